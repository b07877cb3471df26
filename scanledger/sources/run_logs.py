"""The logs that scan runs leave behind: run logs and the error logs of both walks.

A host's runs of one day append to ``<folder>/<host>.log``.  The errors of its last run are in two
more files of that folder, whose names are swapped at the source: ``checksum_<host>_<day>.log``
holds those of the listing walk, ``index_<host>_<day>.log`` those of the hashing walk.  Lines arrive
as rows ``(line_id, source_file, line_no, line)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanledger.functions.times import whole_second_time
from scanledger.sources.listings import file_name

_ERROR_LOG = r"^(index|checksum)_"
_TIME = r"(?s)^\[([0-9: -]{19})\] "
_MESSAGE = _TIME + r"\[([^\]]*)\] \[([^\]]*)\] (.*)\z"
_FATAL = _TIME + r".*?: line [0-9]+: .*?: ERROR: (.*)\z"
_OPENING = r"^Starting filesystem scan v(.+) \(([^()]+)\)$"
#: The messages that mark the begin and end of the two walks.
MARKS = {
    "list_start": "Starting file indexing",
    "list_finish": "Finished file indexing",
    "hash_start": "Starting checksum indexing",
    "hash_finish": "Finished checksum indexing",
}
RUN_COLUMNS = ["run_id", "source_file", "hostname", "scan_uuid", "version", "started", *MARKS, "warnings", "error"]


def _is_error_log(source: Column) -> Column:
    return file_name(source).rlike(_ERROR_LOG)


def _folder(source: Column) -> Column:
    """The file's folder with its slash, or the empty text."""
    return F.substring(source, F.lit(1), F.length(source) - F.length(file_name(source)))


def parse_runs(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per run, and the lines of run logs that are no messages.

    A run begins with its opening message and takes all lines up to the next one of its file.  Times
    that its log does not have are NULL, so a run without ``hash_finish`` was stopped or still goes
    on.  ``line_no`` (of the opening line) orders the runs of a file.  Rejects are lines of no known
    form or with an impossible time: ``source_file``, ``line_no``, ``line``, ``reason``.
    """
    own = lines.where(~_is_error_log(F.col("source_file")) & F.col("source_file").endswith(".log"))
    form = F.when(F.col("line").rlike(_MESSAGE), "message").when(F.col("line").rlike(_FATAL), "fatal")
    read = own.withColumn("form", form).withColumn("time", whole_second_time(F.regexp_extract("line", _TIME, 1)))
    bad = F.when(F.col("form").isNull(), "no_log_line").when(F.col("time").isNull(), "bad_time")
    rejects = read.select("source_file", "line_no", "line", bad.alias("reason")).where("reason IS NOT NULL")

    is_message = F.col("form") == "message"
    said = read.where("form IS NOT NULL AND time IS NOT NULL").select(
        "line_id", "source_file", "line_no", "time",
        F.when(is_message, F.regexp_extract("line", _MESSAGE, 2)).alias("level"),
        F.when(is_message, F.regexp_extract("line", _MESSAGE, 4)).alias("message"),
        F.when(~is_message, F.regexp_extract("line", _FATAL, 2)).alias("fatal"))
    opening = F.when(F.col("message").rlike(_OPENING), F.struct(
        F.col("line_id").alias("run_id"), "line_no", F.regexp_extract("message", _OPENING, 2).alias("scan_uuid"),
        F.regexp_extract("message", _OPENING, 1).alias("version"), F.col("time").alias("started")))
    so_far = Window.partitionBy("source_file").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    placed = said.withColumn("run", F.last(opening, ignorenulls=True).over(so_far)).where("run IS NOT NULL")
    runs = placed.groupBy("source_file", "run").agg(
        *[F.min_by("time", F.when(F.col("message") == text, F.col("line_no"))).alias(name) for name, text in MARKS.items()],
        F.count(F.when(F.col("level") == "warning", 1)).alias("warnings"),
        F.min_by("fatal", F.when(F.col("fatal").isNotNull(), F.col("line_no"))).alias("error"))
    host = F.regexp_replace(file_name(F.col("source_file")), r"\.log$", "")
    return runs.select("source_file", host.alias("hostname"), "run.*", *MARKS, "warnings", "error"), rejects


def parse_read_errors(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Files and folders that a walk could not read, and the lines of error logs that are no such error.

    Errors: ``line_id, hostname, scan_uuid, walk, name, message``, one per line, ``walk`` being
    ``list`` or ``hash``.  Every run overwrites the error logs, so errors belong to the last run of
    the host's run log that began this walk; without one, ``scan_uuid`` is NULL.
    """
    source, line = F.col("source_file"), F.col("line")
    own = lines.where(_is_error_log(source) & source.endswith(".log"))
    message = F.substring_index(line, ": ", -1)
    head = F.substring(line, F.lit(1), F.length(line) - F.length(message) - 2)  # all before the last ": "
    find, md5sum = "find: '", "md5sum: "
    name = F.when(head.startswith(find) & head.endswith("'") & (F.length(head) > len(find)),
                  F.substring(head, F.lit(len(find) + 1), F.length(head) - len(find) - 1)).when(
        head.startswith(md5sum), F.substring(head, F.lit(len(md5sum) + 1), F.length(head)))
    host = F.regexp_extract(file_name(source), r"^(?:index|checksum)_(.+)_[0-9]{8}\.log$", 1)
    read = own.select(
        "line_id", "source_file", "line_no", "line", host.alias("hostname"), name.alias("name"), message.alias("message"),
        F.when(file_name(source).startswith("checksum_"), "list").otherwise("hash").alias("walk"),
        F.concat(_folder(source), host, F.lit(".log")).alias("run_log"))
    rejects = read.where("name IS NULL").select("source_file", "line_no", "line", F.lit("no_read_error").alias("reason"))

    begun = F.explode(F.array(
        F.struct(F.lit("list").alias("walk"), F.col("list_start").alias("start")),
        F.struct(F.lit("hash").alias("walk"), F.col("hash_start").alias("start")))).alias("begun")
    last = (parse_runs(lines)[0].select(F.col("source_file").alias("run_log"), "line_no", "scan_uuid", begun)
            .where("begun.start IS NOT NULL").groupBy("run_log", F.col("begun.walk").alias("walk"))
            .agg(F.max_by("scan_uuid", "line_no").alias("scan_uuid")))
    errors = read.where("name IS NOT NULL").join(last, ["run_log", "walk"], "left")
    return errors.select("line_id", "hostname", "scan_uuid", "walk", "name", "message"), rejects
