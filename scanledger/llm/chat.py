"""Formatting conversations for training with templates compiled to Python closures.

The template language has text, ``{{ expression }}``, ``{% for x in xs %}``, ``{% if %}``, ``{% elif %}``,
``{% else %}`` and ``{% generation %}``, which marks what the model is to learn.  Expressions are
names, fields, literals, ``+``, comparisons, ``and``, ``or``, ``not`` and calls of the functions in
``FUNCTIONS``; anything else is refused when the template is compiled, so a template can't reach
Python objects.  Parts without names are computed once, at that time.
"""

from __future__ import annotations

import ast
import hashlib
import operator
import re
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def escape(text: str) -> str:
    r"""Make control strings, which start with ``<|``, harmless: ``<|`` to ``<\|``, ``<\|`` to ``<\\|`` ..."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


FUNCTIONS: dict[str, Callable] = {"escape": escape, "trim": str.strip, "upper": str.upper, "lower": str.lower}

TEMPLATE = (
    "{% for turn in turns %}<|start|>{{ escape(turn.role) }}<|text|>"
    "{% if turn.role == 'assistant' %}{% generation %}{{ escape(turn.text) }}{% endgeneration %}"
    "{% else %}{{ escape(turn.text) }}{% endif %}<|end|>{% endfor %}"
)
_TURN = re.compile(r"<\|start\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)

_COMPARE = {ast.Eq: operator.eq, ast.NotEq: operator.ne, ast.In: lambda a, b: a in b, ast.NotIn: lambda a, b: a not in b}


class _Constant:
    """A value known when the template is compiled."""

    def __init__(self, value):
        self.value = value

    def __call__(self, names: dict):
        return self.value


def _fold(call: Callable, parts: list[Callable]) -> Callable:
    """``call`` on the parts' values, at once if all are constants."""
    if all(isinstance(p, _Constant) for p in parts):
        return _Constant(call(*[p.value for p in parts]))
    return lambda names: call(*[p(names) for p in parts])


def _expression(node: ast.AST) -> Callable:
    if isinstance(node, ast.Expression):
        return _expression(node.body)
    if isinstance(node, ast.Constant) and isinstance(node.value, str | int | bool | None):
        return _Constant(node.value)
    if isinstance(node, ast.Name):
        return lambda names, key=node.id: names[key]
    if isinstance(node, ast.Attribute):
        return _fold(lambda row, key=node.attr: dict.__getitem__(row, key), [_expression(node.value)])
    if isinstance(node, ast.BinOp) and isinstance(node.op, ast.Add):
        return _fold(operator.add, [_expression(node.left), _expression(node.right)])
    if isinstance(node, ast.UnaryOp) and isinstance(node.op, ast.Not):
        return _fold(operator.not_, [_expression(node.operand)])
    if isinstance(node, ast.BoolOp):
        test = all if isinstance(node.op, ast.And) else any
        return _fold(lambda *values: test(values), [_expression(v) for v in node.values])
    if isinstance(node, ast.Compare) and len(node.ops) == 1 and type(node.ops[0]) in _COMPARE:
        return _fold(_COMPARE[type(node.ops[0])], [_expression(node.left), _expression(node.comparators[0])])
    if (isinstance(node, ast.Call) and isinstance(node.func, ast.Name) and node.func.id in FUNCTIONS and not node.keywords):
        return _fold(FUNCTIONS[node.func.id], [_expression(a) for a in node.args])
    raise ValueError(f"not allowed in a template: {ast.unparse(node)}")


class _Output:
    def __init__(self):
        self.parts: list[str] = []
        self.size = 0
        self.spans: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.size += len(text)


def _sequence(steps: list) -> Callable:
    """Run steps in order; neighbouring texts become one."""
    merged: list = []
    for step in steps:
        if isinstance(step, str) and merged and isinstance(merged[-1], str):
            merged[-1] += step
        elif step != "":
            merged.append(step)
    calls = [(lambda names, out, text=s: out.write(text)) if isinstance(s, str) else s for s in merged]

    def run(names: dict, out: _Output) -> None:
        for call in calls:
            call(names, out)

    return run


def _body(tokens: Iterator[str], ends: tuple[str, ...]) -> tuple[Callable, str]:
    """Compile up to one of the given end tags; return it too."""
    steps: list = []
    for token in tokens:
        if token.startswith("{{"):
            value = _expression(ast.parse(token[2:-2].strip(), mode="eval"))
            steps.append(str(value.value) if isinstance(value, _Constant) else
                         lambda names, out, value=value: out.write(str(value(names))))
        elif token.startswith("{%"):
            tag = token[2:-2].strip()
            if tag.split(" ")[0] in ends:
                return _sequence(steps), tag
            steps.append(_block(tag, tokens))
        else:
            steps.append(token)
    if ends:
        raise ValueError(f"missing {' or '.join(ends)}")
    return _sequence(steps), ""


def _block(tag: str, tokens: Iterator[str]) -> Callable | str:
    if match := re.fullmatch(r"for (\w+) in (.+)", tag):
        (name, source), (body, _) = match.groups(), _body(tokens, ("endfor",))
        values = _expression(ast.parse(source, mode="eval"))

        def loop(names: dict, out: _Output) -> None:
            for value in values(names):
                body({**names, name: value}, out)

        return loop
    if tag == "generation":
        body, _ = _body(tokens, ("endgeneration",))

        def mark(names: dict, out: _Output) -> None:
            start = out.size
            body(names, out)
            out.spans.append((start, out.size))

        return mark
    if match := re.fullmatch(r"(?:el)?if (.+)", tag):
        test = _expression(ast.parse(match[1], mode="eval"))
        yes, end = _body(tokens, ("elif", "else", "endif"))
        no = _block(end, tokens) if end.startswith("elif") else _body(tokens, ("endif",))[0] if end == "else" else _sequence([])
        if isinstance(test, _Constant):
            return yes if test.value else no
        return lambda names, out: (yes if test(names) else no)(names, out)
    raise ValueError(f"unknown tag: {tag}")


def compile_template(source: str) -> Callable[[dict], tuple[str, list[tuple[int, int]]]]:
    """A function that takes names and returns the text and its generation spans, in code points."""
    run, _ = _body(iter(re.split(r"(\{\{.*?\}\}|\{%.*?%\})", source, flags=re.DOTALL)), ())

    def render(names: dict) -> tuple[str, list[tuple[int, int]]]:
        out = _Output()
        run(names, out)
        return "".join(out.parts), out.spans

    return render


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """``conv_id, text, spans``: each conversation formatted, and the spans that the model learns.

    ``turns`` has ``conv_id, turn, role, text``, one row per turn; null roles and texts are empty.
    Turns are in order of ``turn``, rows that repeat one in order of role and text.  A conversation
    becomes one row, so it must fit in a task's memory; others pass through one at a time.
    """
    compile_template(template)  # refuse a bad template before any task starts

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            yield from batch.to_pylist()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template)
        for conv_id, own in groupby(rows(batches), key=lambda r: r["conv_id"]):
            text, spans = render({"turns": own})
            yield pa.RecordBatch.from_pydict({"conv_id": pa.array([conv_id], pa.int64()), "text": [text], "spans": pa.array(
                [[{"start": a, "stop": b} for a, b in spans]], pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))})

    ordered = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                           F.coalesce("text", F.lit("")).alias("text"))
    return (ordered.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(run, "conv_id long, text string, spans array<struct<start: int, stop: int>>"))


def read_turns(text: str) -> list[tuple[str, str]]:
    """Roles and texts of a conversation formatted with ``TEMPLATE``."""
    return [(unescape(role), unescape(said)) for role, said in _TURN.findall(text)]


def digest_conversations(turns: DataFrame) -> DataFrame:
    """Format all conversations and read them back: counts and digests of turns and of what is learnt."""

    def read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                said = read_turns(row["text"])
                learnt = "".join(unescape(row["text"][s["start"] : s["stop"]]) for s in row["spans"])
                out.append((row["conv_id"], len(said), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in said).encode()).hexdigest(),
                            len(learnt), hashlib.sha256(learnt.encode()).hexdigest(), len(row["text"])))
            names = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")
            yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*out)))) if out else {n: [] for n in names})

    return format_conversations(turns).mapInArrow(
        read_back, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
