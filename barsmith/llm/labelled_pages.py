"""Labelled example pages that the extraction model is trained on.

The pages are made up: page parts whose role is known, each in the wordings
of markup in common use, put together in several layouts. ``data-role`` marks
where a part begins and whether it is main text.
"""

from __future__ import annotations

from collections.abc import Iterator

SENTENCE = "The town council met on Tuesday to discuss the new bridge, which opens next spring after years of work. "
LINKS = "".join(f'<li><a href="/{w}">{w}</a></li>' for w in ("Home", "News", "Sport", "Contact", "About us"))

WORDS = (SENTENCE * 6).split()
MAIN_PARTS = [
    *[f"<p>{' '.join(WORDS[:n])}</p>" for n in (1, 2, 3, 5, 7, 10, 14, 20, 30, 45, 70, 100)],
    *[f"<{tag}>{' '.join(WORDS[:n])}</{tag}>" for tag in ("h1", "h2", "h3") for n in (1, 3, 6, 12, 20)],
    f"<div>{SENTENCE * 2}</div>", f"<blockquote><p>{SENTENCE}</p></blockquote>", f"<ul><li>{SENTENCE}</li><li>Steel and stone</li></ul>",
    f"<ol><li>Dig.</li><li>{SENTENCE}</li></ol>", "<table><tr><th>Year</th><td>Length in metres</td></tr><tr><td>1900</td><td>120</td></tr></table>",
    "It rained.", SENTENCE, f"{SENTENCE * 3}<br><br>{SENTENCE}", f"<div>{SENTENCE}</div>", "<div><p>It rained.</p></div>", "<div>It rained.</div>",
    "<pre>span = load / width</pre>", "<figure><figcaption>The old bridge in winter.</figcaption></figure>",
    f'<section>{"<p>" + SENTENCE * 4 + "</p>"}</section>', f'<p>{SENTENCE}<a href="/more">the full report</a> {SENTENCE}</p>',
]

OTHER_PARTS = [
    f"<nav><ul>{LINKS}</ul></nav>", f'<div class="menu navigation navbar"><ul>{LINKS}</ul></div>', f'<ul class="breadcrumbs breadcrumb">{LINKS}</ul>',
    "<header><h1>The Daily Example</h1></header>", "<header><h1>Example</h1></header>", '<header><h1><a href="/">The Daily Example</a></h1><h2>News since 1900</h2></header>', '<div class="header top"><h1>The Daily Example</h1></div>', "<header><div>The Daily Example</div><p>News since 1900</p></header>", '<div id="header" class="masthead site-header banner"><p>The Daily Example</p></div>',
    "<footer><p>&copy; 2020 The Daily Example. All rights reserved.</p></footer>", '<div class="footer site-footer copyright">&copy; 2020 Example</div>',
    f"<aside><h3>Most read</h3><ul>{LINKS}</ul><p>{SENTENCE}</p></aside>", f'<div class="sidebar side-bar widget" id="sidebar"><h3>Related</h3><p>{SENTENCE}</p></div>',
    f'<div class="ad ads advert advertisement sponsored promo">{SENTENCE}</div>', '<div class="ad">Buy now and save.</div>',
    '<div class="banner promotion"><p>Half price until Sunday!</p></div>',
    f'<div class="cookie cookies consent notice gdpr"><p>We use cookies. {SENTENCE}</p><button>Accept</button></div>', '<div class="notice alert popup modal">Our terms have changed.</div>',
    '<form class="newsletter subscribe signup search login"><label>Your address</label><button>Send</button></form>', "<form><p>Sign up for our letter.</p></form>",
    f'<div class="comments comment-list" id="comments"><h3>Comments</h3><div class="comment reply"><p>{SENTENCE * 2}</p></div></div>',
    f'<section class="comments responses discussion disqus"><article class="comment"><p>{SENTENCE}</p></article><p>I agree.</p></section>',
    f'<div class="share social sharing related recommended">{LINKS}</div>', f'<div class="pagination pager tags">{LINKS}</div>', f"<ul>{LINKS}</ul>", "<button>More</button>",
]

# Long articles, and notes of a heading or a paragraph or two.
PARTS_OF_TEXT = (14, 1, 2)

LAYOUTS = [
    "<html><body>{before}<article data-role=main>{main}</article>{after}</body></html>",
    "<html><body>{before}<main data-role=main>{main}</main>{after}</body></html>",
    '<html><body><div class="page wrapper container">{before}<div class="content article post entry story body text main" data-role=main>{main}</div>{after}</div></body></html>',
    '<html><body>{before}<div id="content" data-role=main>{main}{inside}</div>{after}</body></html>',
    "<html><body><main><article data-role=main>{main}{inside}</article></main>{after}</body></html>",
    "<html><body>{before}<div data-role=main>{main}</div>{after}</body></html>",
    "<html><body data-role=main>{main}{inside}</body></html>",
    # Text right on the page; the comment says so for the page itself.
    "<!-- data-role=main -->{before}{main}{after}",
    "<!-- data-role=main --><html><body>{before}{main}{inside}{main}</body></html>",
    "<!-- data-role=main --><html><body>{main}</body></html>",
]


def labelled_pages() -> Iterator[str]:
    """Every layout with changing selections of parts, so that each part appears in each."""
    other = [f"<div data-role=other>{part}</div>" if part.startswith("<ul>") else part.replace(">", " data-role=other>", 1) for part in OTHER_PARTS]
    for turn in range(len(OTHER_PARTS)):
        for k, layout in enumerate(LAYOUTS):
            part = [other[(turn + k + i * 5) % len(other)] for i in range(5)]
            for parts in PARTS_OF_TEXT:
                main = "".join(MAIN_PARTS[(turn + k + i * 3) % len(MAIN_PARTS)] for i in range(parts))
                yield layout.format(before=part[0] + part[1], main=main, inside=part[2], after=part[3] + part[4])
            yield layout.format(before="", main=MAIN_PARTS[(turn + k) % len(MAIN_PARTS)], inside="", after="")  # a note and nothing else
