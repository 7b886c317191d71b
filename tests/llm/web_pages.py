"""Handwritten HTML test pages that share no code with the models' training examples.

All sites, names and texts are synthetic.
"""

import random

from tests.llm.support import generate_text

FIRST = generate_text(1, 60) + "."
SECOND = generate_text(2, 40) + "."
MENU = "".join(f'<li><a href="/{i}">Topic {i}</a>' for i in range(5))
ARTICLE = f"<h1>Title</h1><p>{FIRST}<p>Yes.<p>{SECOND}"
ARTICLE_TEXT = f"Title\n\n{FIRST}\n\nYes.\n\n{SECOND}"

# (HTML, expected text) pairs, each targeting one way that content extraction can fail.
CASES = [
    (None, ""),
    ("", ""),
    ("Just words", "Just words"),
    (f"<p>{FIRST}<p>{SECOND}", f"{FIRST}\n\n{SECOND}"),
    (f"<nav><ul>{MENU}</ul></nav><footer>{FIRST}</footer>", ""),
    (
        f"<title>Tab</title><style>p{{}}</style><script>t='</p>'</script><header>{FIRST}</header>"
        f"<div class='cookie-notice'>{FIRST}</div><!-- {FIRST} --><article>{ARTICLE}"
        f"<div class=ad>{SECOND}</div><form><p>{SECOND}<button>Go</button></form></article>"
        f"<aside><article>{FIRST}</article></aside><p>{SECOND}"
        f"<section id=comments><article>{SECOND}</article></section><footer>{FIRST}</footer>",
        ARTICLE_TEXT,
    ),
    (f"<body class=has-sidebar><form><main>{ARTICLE}</main></form>", ARTICLE_TEXT),
    (
        f"<div class=sideBar>{FIRST}</div><div class=post-body>{ARTICLE}</div><div>Legal</div>",
        ARTICLE_TEXT,
    ),
    (
        f"<div><ul>{MENU}<li>Read on.{MENU}</ul></div><div>{ARTICLE}</div>"
        f"<div><ul>{MENU}</ul></div>",
        ARTICLE_TEXT,
    ),
    (
        "<article><header><h1> A&amp;B&#233;&lt;p&gt; </h1></header>"
        "x<b>y\n</b> z<br>w<i hidden>no</i>"
        "<ul><li>1<li><a href=/>2</a></ul><table><tr><td>3<td>4</table><p>&nbsp;<p>😀 <b",
        "A&Bé<p>\n\nxy z w\n\n1\n\n2\n\n3\n\n4\n\n😀",
    ),
    (
        f"<div class='page right-sidebar'><article class=comments-open>{ARTICLE}"
        f"<div class=ad>{SECOND}</div></article><div class=sidebar>{FIRST}</div></div>",
        ARTICLE_TEXT,
    ),
    (
        f"<div class=sidebar><article><h1>Teaser</h1><p>{SECOND}</article></div>"
        f"<div class=post>{ARTICLE}</div>",
        ARTICLE_TEXT,
    ),
    (
        f"<div class=main-header>{SECOND}</div><div class=post><header class=entry-header>"
        f"<h1>{SECOND}</h1></header><p>{FIRST}</div>",
        f"{SECOND}\n\n{FIRST}",
    ),
    (
        f"<article>{ARTICLE}<section id=side-effects><h2>Side effects</h2><p>{FIRST}</section>"
        "<section id=related-work><h2>Related work</h2><p>Little is known.</section></article>",
        f"{ARTICLE_TEXT}\n\nSide effects\n\n{FIRST}\n\nRelated work\n\nLittle is known.",
    ),
    (
        "<article><p>He studied <a href=/ class=social-link>sociology</a> and the"
        " <span class=search-term>history</span> of labour.</article>",
        "He studied sociology and the history of labour.",
    ),
    (
        f"<div class='layout sidebar-right'><div class=post><p>{FIRST}<p>{SECOND}</div></div>",
        f"{FIRST}\n\n{SECOND}",
    ),
    (
        f"<div class='layout sidebar-right'><div class=post>{ARTICLE}</div>"
        f"<div class=sidebar><p>{FIRST} More.</div></div>",
        ARTICLE_TEXT,
    ),
    (
        f"<nav><ul>{MENU}</ul></nav><article class='post comments-open'><h2>Note</h2>"
        f"<p>A short one.</article><footer>{FIRST}</footer>",
        "Note\n\nA short one.",
    ),
    (
        f"<main><header><h1>Site</h1><p>News of the day</header><ul>{MENU}</ul>"
        f"<article>{ARTICLE}</article><div id=disqus_thread><p>{FIRST} Thanks!</div></main>",
        ARTICLE_TEXT,
    ),
    (
        f"<article><h1>Hi</h1><p>Hi</article><div id=comments>{f'<p>{FIRST}' * 200}</div>",
        "Hi\n\nHi",
    ),
    (
        f"<div class=ad>{FIRST}</div><article><h1>a</h1><p>b</article><footer>{SECOND}",
        "a\n\nb",
    ),
    (f"<nav><ul>{MENU}</ul></nav>{ARTICLE}<footer>{FIRST}</footer>", ARTICLE_TEXT),
    (
        f"<main>{ARTICLE}<div class=share>Share this</div><nav>{MENU}</nav><aside>{FIRST}</aside>"
        f"<section class=reader-comments><h2>Replies</h2><p>{FIRST}</section></main>",
        ARTICLE_TEXT,
    ),
    ("<article>" + "<div>" * 5_000 + "deep", "deep"),
    ("<article>" + f"<p>{SECOND}" * 5_000, "\n\n".join([SECOND] * 5_000)),
]

# Full-page layouts. From "tables" onwards, no semantic tag, class or ID marks the main content.
TEMPLATES = {
    "blog": """
        <body class="single has-sidebar"><div id=page><header id=masthead class=site-header>
        <p class=site-title>{link}</p><p class=site-description>{line}</p>
        <nav class=main-navigation><ul>{items}</ul></nav></header>
        <div class=site-content><main class=site-main><article class="post tag-social">
        <header class=entry-header><h1 class=entry-title>{title}</h1></header>
        <div class=entry-content>{body}<div class=share-buttons><ul>{items}</ul></div></div>
        <footer class=entry-footer>Posted in {link}</footer></article>
        <div id=comments class=comments-area><h2>2 thoughts</h2><ol class=comment-list>
        <li class=comment><article class=comment-body><p>{talk}</article></ol></div></main>
        <aside class=widget-area><section><h2>About</h2><p>{talk}</section></aside></div>
        <footer class=site-footer>{line}</footer></div>""",
    "news": """
        <div role=dialog><p>{talk}<button>Agree</button></div><div role=banner>{link}
        <div role=navigation><ul>{items}</ul></div></div><div role=main><div class=story>
        <h1>{title}</h1><div class=story__text>{body}</div><div class=dfp-ad-slot>{line}</div></div>
        <div class=more><h2>Most read</h2><ol>{items}</ol></div></div>
        <div role=contentinfo><p>{talk}</div>""",
    "manual": """
        <div class=topbar>{link} {link}</div><div class="grid with-nav">
        <div class=toc><p>Contents<ul>{items}{items}</ul></div><div class=document>
        <div class=breadcrumbs>{link} » {link}</div><section id=search-syntax><h1>{title}</h1>{body}
        </section></div></div><div class=footer>© {line}</div>""",
    "magazine": """
        <div id=cookie-law-info-bar><span>{talk}</span><button>OK</button></div>
        <header class=Masthead><div class=Masthead__logo>{link}</div><ul>{items}</ul></header>
        <div class="container ad-free"><div class=row><div class=col-md-8><article class=Piece>
        <div class=Piece__top><h1>{title}</h1></div><div class=RichText>{body}</div>
        <aside class=Piece__more><h4>More</h4><ul>{items}</ul></aside></article>
        <section class=Discussion><h3>Talk</h3><div><b>{link}</b><p>{talk}</div>
        <div><b>{link}</b><p>{line}</div><textarea></textarea></section></div>
        <div class=col-md-4><div class=card><p>{line}</p>{link}</div></div></div></div>
        <footer><ul>{items}</ul><small>{line}</small></footer>""",
    "one form": """
        <form id=aspnetForm><input type=hidden><div id=hd>{link}<input></div>
        <div id=leftNav><ul>{items}</ul></div><div id=ctl00_MainContent><h1>{title}</h1>{body}</div>
        <div id=ft>{link} | {link}<br>© {line}</div></form>""",
    "tables": """
        <table><tr><td colspan=2>{link}<tr><td>{link}<br>{link}<br>{link}<br>{link}
        <td><h1>{title}</h1>{body}</td><tr><td colspan=2>{link} | {link} | © {line}</table>""",
    "generated classes": """
        <div class=x1f><div class=k9><ul>{items}<li>{line}{items}</ul></div><div class=q2z>
        <div class=m7><h1>{title}</h1>{body}</div><div class=b4><div class=w><h3>{link}</h3>
        <p>{line}</div><div class=w><h3>{link}</h3><p>{line}</div></div></div>
        <div class=z0><ul>{items}</ul><div>© {line}</div></div></div>""",
    "bare divisions": """
        <div><div>{link}</div><div>{link}</div><div>{line}</div><div>{link}</div></div>
        <div><h2>{title}</h2>{body}</div>
        <div><div>{line}<input><button>Join</button></div><ul>{items}</ul></div>""",
    "unmarked replies": """
        <div><div>{link} {link} {link}</div><div><div><h1>{title}</h1><div>{body}</div></div>
        <div><div><div>{link}</div><div>{talk}</div><div>{link}</div></div>
        <div><div>{link}</div><div>{line}</div><div>{link}</div></div></div></div>
        <div>© {line}</div></div>""",
    "one level": """
        <ul>{items}</ul><hr><h1>{title}</h1>{body}<hr><center>{link} | {link} | {link}</center>""",
    "link farm": """
        <div><div><p>{link}<p>{link}<p>{talk}<p>{link}<p>{link}</div>
        <div><div>{title}</div>{body}</div><div><p>{link}<p>{line}<p>{link}</div></div>""",
}


def generate_page(template_name: str, seed: int) -> tuple[str, str]:
    """Render one of the ``TEMPLATES`` and return its HTML and expected main text."""
    rng = random.Random(seed)

    def make_text(min_words, max_words):
        return generate_text(
            rng.random(), rng.randint(min_words, max_words)
        ).capitalize()

    block_specs = [("<p>{}.</p>", 20, 90)] * 5 + [
        ("<h2>{}</h2>", 1, 5),
        ("<p>{}</p>", 1, 3),
    ]
    block_specs += [
        ("<blockquote>{}.</blockquote>", 8, 30),
        ("<p><a href=/>{}</a></p>", 3, 8),
    ]
    selected_specs = [
        block_specs[0],
        *rng.choices(block_specs, k=rng.randint(0, 8)),
        block_specs[0],
    ]
    blocks = [
        (markup, make_text(min_words, max_words))
        for markup, min_words, max_words in selected_specs
    ]
    title = make_text(3, 9)
    html = TEMPLATES[template_name].format(
        title=title,
        body="".join(markup.format(content) for markup, content in blocks),
        link=f"<a href=/>{make_text(1, 4)}</a>",
        items="".join(
            f"<li><a href=/>{make_text(1, 3)}</a>" for _ in range(rng.randint(3, 7))
        ),
        line=make_text(4, 14) + ".",
        talk=make_text(20, 120) + ".",
    )
    return html, "\n\n".join(
        [title, *(content + "." * ("}." in markup) for markup, content in blocks)]
    )
