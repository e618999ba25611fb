"""Synthetic HTML pages modelled on common site generators, paired with their expected main text."""

TITLE = "Flood closes the old bridge"
PARAGRAPHS = [
    "The river rose by two metres overnight, and the old bridge was closed to all traffic before dawn.",
    "Engineers expect to open it again on Friday, once the piers have been inspected by divers.",
    "Until then, buses take the ring road, which adds about twenty minutes to the journey into town.",
    "The council says that sandbags can be collected from the depot for as long as stocks last.",
]
A, B, C, D = (f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
H1 = f"<h1>{TITLE}</h1>"
MENU = "<ul><li><a href=/>Home</a></li><li><a href=/w>World</a></li><li><a href=/s>Sport</a></li></ul>"
READER_COMMENT = "<p>I crossed that bridge every day for thirty years and never once saw the water this high.</p>"
FOOTER = "<footer><p>The Daily is published by a made-up company in a made-up town.</p></footer>"
TEASER = "<article><h3><a href=/x>Market reopens</a></h3><p>Traders are back after a week away.</p></article>"


def text(*middle_lines: str) -> str:
    return "\n".join([TITLE, *PARAGRAPHS[:2], *middle_lines, *PARAGRAPHS[2:]])


def article(middle_html: str = "", after: str = "") -> str:
    return f"<nav>{MENU}</nav><article>{H1}{A}{B}{middle_html}{C}{D}</article>{after}{FOOTER}"


SITE_PAGES = {
    "blog with taxonomy classes": (
        f"<header id=masthead><p class=site-title><a href=/>Daily</a></p><nav>{MENU}</nav></header><main id=main>"
        "<article class='post-7 post type-post hentry category-social tag-river tag-legal'>"
        f"<header class=entry-header>{H1}</header><div class=entry-content>{A}{B}{C}{D}</div>"
        "<footer class=entry-footer>Filed under <a href=/n>News</a></footer></article>"
        f"<div id=comments><ol>{f'<li class=comment><article>{READER_COMMENT}</article>' * 3}</ol></div></main>{FOOTER}",
        text(),
    ),
    "article with state classes": (
        f"<nav>{MENU}</nav><article class='story has-comments no-ads comments-open'>{H1}{A}{B}{C}{D}</article>{FOOTER}",
        text(),
    ),
    "article with a misleading class": (
        f"<nav>{MENU}</nav><article class='story legal'>{H1}{A}{B}{C}{D}</article>{FOOTER}",
        text(),
    ),
    "container with a misleading class": (
        f"<nav>{MENU}</nav><div class='story social'>{H1}{A}{B}{C}{D}</div>{FOOTER}",
        text(),
    ),
    "page within one form": (
        f"<form id=mainForm><input type=hidden><div id=menu>{MENU}</div><div id=content>{H1}{A}{B}{C}{D}</div>"
        "<div id=footer>All rights reserved</div></form>",
        text(),
    ),
    "headings with anchors": (
        article(
            f"<h2 id=social-response>Social response</h2>{READER_COMMENT}<h2 id=related-work>Related work</h2>"
        ),
        text("Social response", READER_COMMENT[3:-4], "Related work"),
    ),
    "manual with named sections": (
        f"<div role=navigation>{MENU}</div><div class=body role=main><section id=flood-closes-the-old-bridge>{H1}{A}{B}"
        f"<section id=search-and-rescue><h2>Search and rescue</h2>{C}{D}</section></section></div>{FOOTER}",
        text("Search and rescue"),
    ),
    "inline furniture": (
        article(
            "<span class=ad-label>Paid message from a partner</span><p><a class=share href=/s>Pass it on</a></p>"
        ),
        text(),
    ),
    "inline names within prose": (
        article(
            "<p>Read the <a class=related href=/r>report</a> and its <span class=legal>terms</span> in full.</p>"
        ),
        text("Read the report and its terms in full."),
    ),
    "furniture named by other attributes": (
        article(
            "<div aria-label=Advertisement><p>Our boots keep the water out, whatever the weather may bring.</p></div>"
            "<div data-testid=newsletter-box><p>Get the day's stories in your inbox every morning.</p></div>"
        ),
        text(),
    ),
    "names without separators": (
        article(
            "<div class=adsbox><p>Our boots keep the water out, whatever the weather may bring.</p></div>"
            "<div id=cookiebanner><p>This site remembers your visit in order to serve you better.</p></div>",
            f"<div class=commentlist>{READER_COMMENT * 9}</div>",
        ),
        text(),
    ),
    "custom elements": (
        article(
            "<ad-slot><p>Our boots keep the water out, whatever the weather may bring.</p></ad-slot>"
        ),
        text(),
    ),
    "site header with a plain title": (
        "<header><h1>The Daily</h1><p>News from the valley, every day since the mill opened.</p></header>"
        f"<div class=post><h2>{TITLE}</h2>{A}{B}{C}{D}</div>{FOOTER}",
        text(),
    ),
    "named site header": (
        "<div id=header><h1>The Daily</h1><p>News from the valley, every day since the mill opened.</p></div>"
        f"<div id=page><h2>{TITLE}</h2>{A}{B}{C}{D}</div><div id=footer>All rights reserved</div>",
        text(),
    ),
    "teasers after the article": (
        article(after=f"<section><h2>More stories</h2>{TEASER * 4}</section>"),
        text(),
    ),
    "every paragraph in its own wrapper": (
        f"<nav>{MENU}</nav><main><article><div>{H1}</div>"
        + "".join(
            f"<div class=css-1x><div class=css-2y>{block}</div></div>"
            for block in (A, B, C, D)
        )
        + f"</article></main>{FOOTER}",
        text(),
    ),
    "code, table and nested list": (
        article(
            "<div class=highlight><pre><code><span class=comment># metres</span></code></pre></div>"
            "<div class=table-wrap><table><tr><th>Day<th>Level<tr><td>Monday<td>4.2</table></div>"
            "<ul><li>North bank<ul><li>Mill Lane</ul><li>South bank</ul>"
        ),
        text(
            "# metres",
            "Day",
            "Level",
            "Monday",
            "4.2",
            "North bank",
            "Mill Lane",
            "South bank",
        ),
    ),
    "comments inside the article": (
        f"<nav>{MENU}</nav><article>{H1}{A}{B}{C}{D}<section class=responses>{READER_COMMENT * 40}</section></article>{FOOTER}",
        text(),
    ),
    "utility classes": (
        f"<nav>{MENU}</nav><main class='mx-auto text-base'><div class='prose text-lg'>{H1}{A}{B}{C}{D}</div>"
        f"<aside class='text-sm'><div class=text-gray>{READER_COMMENT * 6}</div></aside></main>{FOOTER}",
        text(),
    ),
}
