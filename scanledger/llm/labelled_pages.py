"""Labelled web pages to learn from: made-up pages whose main text is marked.

``data-main="yes"`` on an element says that its text belongs to the article, ``"no"`` that it does not.
Pages are composed from the layouts and names that web sites commonly use.  In some of them names
say nothing, so that what a page looks like has to be learnt as well.
"""

from __future__ import annotations

import random

#: Elements and names that hold an article.
MAIN = """article; main; article post; article hentry; section article-body; div content; div main-content; div post-content; div entry-content;
div article-text; div story; div story-body; div post; div entry; div body-text; div page-content; div text; section content; div"""
#: What surrounds an article, by the kind of its text.
AROUND = {
    "links": """nav; nav menu; nav navbar; div nav; div navigation; ul menu; div topmenu; div breadcrumbs; div breadcrumb; div pagination; div pager;
div related; div related-posts; aside related; section recommended; div more-stories; div read-next; div tags; div categories; div toc; div sitemap;
aside; aside sidebar; div sidebar; div sidebar-left; div side; div widget; div widget-area; div links; div archive; div""",
    "short": """header; header site-header; div header; div masthead; div topbar; div logo; div branding; footer; footer site-footer; div footer;
div bottom; div copyright; div legal; div imprint; div share; div share-buttons; div social; div sharing; div rating; div toolbar; div print; div""",
    "sentences": """div cookie-notice; div cookie-banner; div cookies; div consent; div gdpr; div notice; div site-notice; div alert; div warning; div banner;
div popup; div modal; div overlay; div paywall; div announcement; aside notice; div disclaimer; div ad; div ads; div advert; div advertisement;
div ad-box; aside ad; div sponsored; div sponsor; div promo; div promotion; div teaser; aside sidebar; div sidebar; aside; footer; div footer; header""",
    "form": """form; form search; div search; div newsletter; div subscribe; div subscription; div signup; div login; form contact; form login; section newsletter""",
    "comments": """div comments; section comments; div comment-list; ol commentlist; div comment; div disqus; div discussion; div responses; div respond;
div replies; div reader-comments; section discussion; ul comments; aside comments; div user-comments; div feedback; div reviews; div guestbook""",
}
PROSE = """a of it we the and low sea was had over rain when from boat made went house water after small river never under light found
carried between morning nothing village through children mountain remembered afternoon""".split()
WRAPPERS = "div page; div wrapper; div container; div site; div layout; div row; section; div outer; div"


def _choose(rng: random.Random, names: str) -> tuple[str, str]:
    tag, _, name = rng.choice(names.split(";")).strip().partition(" ")
    return tag, name


def _words(rng: random.Random, n: int) -> str:
    return " ".join(rng.choices(PROSE, k=n))


def _sentences(rng: random.Random, n: int) -> str:
    return " ".join(_words(rng, rng.randint(1, 18)).capitalize() + rng.choice("....?!") for _ in range(n))


def _element(rng: random.Random, kind: tuple[str, str], inside: str, main: str | None = None, plain: bool = False) -> str:
    tag, name = kind
    if plain:
        tag, name = "div", rng.choice(["", "x1", "c-b", "u7"])
    attribute = rng.choice(["class", "class", "id"])
    return f"<{tag}{f' {attribute}="{name}"' if name else ''}{f' data-main="{main}"' if main else ''}>{inside}</{tag}>"


def _around(rng: random.Random, plain: bool) -> str:
    look = rng.choice(["links", "links", "short", "sentences", "sentences", "form", "comments"])
    if look == "links":
        inside = "".join(f"<li><a href='#'>{_words(rng, rng.randint(1, 6))}</a></li>" for _ in range(rng.randint(2, 12)))
        inside = f"<ul>{inside}</ul>"
    elif look == "short":
        inside = "".join(rng.choice(["<div>{}</div>", "<p>{}</p>", "<span>{}</span> "]).format(_words(rng, rng.randint(1, 6))) for _ in range(rng.randint(1, 4)))
        inside = rng.choice(["", "&copy; 2024 ", "<h1>" + _words(rng, 2) + "</h1>"]) + inside
    elif look == "form":
        inside = f"<p>{_sentences(rng, rng.randint(0, 2))}</p><label>{_words(rng, 2)}</label><input><div>{_words(rng, 3)}</div>"
    else:
        heading = f"<h3>{_words(rng, rng.randint(1, 3))}</h3>" if rng.random() < 0.4 else ""
        texts = [_sentences(rng, rng.randint(1, 5)) for _ in range(rng.randint(1, 6) if look == "comments" else rng.randint(1, 2))]
        form = rng.choice(["<p>{}</p>", "<li>{}</li>", "<div><p>{}</p></div>", "{}<br>"])
        inside = heading + "".join(form.format(text) for text in texts)
    return _element(rng, _choose(rng, AROUND[look]), inside, "no", plain and look in ("links", "short"))


def _article(rng: random.Random) -> str:
    parts = [f"<h1>{_words(rng, rng.randint(1, 12))}</h1>"] if rng.random() < 0.8 else []
    for _ in range(rng.randint(1, 14)):
        kind = rng.random()
        if kind < 0.75:
            parts.append(f"<p>{_sentences(rng, rng.choice([1, 1, 2, 4, 8, 20]))}</p>")
        elif kind < 0.83:
            parts.append(f"<h2>{_words(rng, rng.randint(1, 6))}</h2>")
        elif kind < 0.88:
            parts.append("<ul>" + "".join(f"<li>{_words(rng, rng.randint(1, 12))}</li>" for _ in range(rng.randint(2, 6))) + "</ul>")
        elif kind < 0.92:
            parts.append(f"<blockquote><p>{_sentences(rng, 2)}</p></blockquote>")
        elif kind < 0.95:
            parts.append(f"<figure><img><figcaption>{_words(rng, 6)}</figcaption></figure>")
        elif kind < 0.97:
            parts.append("<table>" + f"<tr><td>{_words(rng, 1)}</td><td>{_words(rng, 2)}</td></tr>" * 3 + "</table>")
        else:
            parts.append(_sentences(rng, 2))
    return "".join(parts)


def labelled_pages(n: int = 400, seed: int = 1) -> list[str]:
    """``n`` pages; the same ones for the same seed."""
    rng, pages = random.Random(seed), []
    for _ in range(n):
        plain = rng.random() < 0.2
        inside = _article(rng)
        for _ in range(rng.choice([0, 0, 1, 2, 3])):
            inside += _around(rng, False)
        body = _element(rng, _choose(rng, MAIN), inside, "yes", plain)
        if rng.random() < 0.5:
            body = _element(rng, _choose(rng, WRAPPERS), "".join(_around(rng, plain) for _ in range(rng.randint(0, 2))) + body)
        before, after = ("".join(_around(rng, plain) for _ in range(rng.randint(0, 4))) for _ in range(2))
        body = before + body + after
        for _ in range(rng.randint(0, 2)):
            body = _element(rng, _choose(rng, WRAPPERS), body)
        pages.append(f"<html><head><title>{_words(rng, 3)}</title></head><body>{body}</body></html>")
    return pages
