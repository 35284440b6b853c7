"""Hand-written page layouts modelled on common site generators. None is in the built-in training set.

Each has a `{title}` placeholder and either a full `{story}` or one split into `{first}` and `{rest}`.
Everything else is boilerplate that extraction should remove.
"""

LAYOUTS = [
    "<form id=page><nav>{menu}</nav><div><h1>{title}</h1>{story}</div><footer>{essay}</footer></form>",
    "<form id=page><nav>{menu}</nav><article><h1>{title}</h1>{story}</article><div class=ad>{essay}</div></form>",
    "<article class='post tag-social category-ads'><h1>{title}</h1>{story}<div class=share>Share this</div></article>",
    "<div class=content-sidebar-wrap><article><h1>{title}</h1>{story}</article><div class=sidebar>{essay}</div></div>",
    "<div class=menu><ul>{menu}</ul><article><h1>{title}</h1>{story}</article>",
    "<div class=ad>Never closed<article><h1>{title}</h1>{story}</article><footer>{essay}</footer>",
    """<div id=mainContent><h1>{title}</h1>{story}</div><div class=adSlot>{essay}</div>
       <div ID=readerComments><p>{essay}</div>""",
    "<div><h1>{title}</h1>{story}</div><div><article><a href=/next>Another story</a></article></div>",
    "<div><h1>{title}</h1>{story}</div><div class=sidebar><h1>Also read</h1><p>{essay}</div>",
    '<article><h1>{title}</h1><div class="builder-widget-container">{story}</div></article>',
    "<main><h1>{title}</h1>{story}<article><p>{remark}</p></article></main>",
    "<div><h2>{title}</h2>{story}</div><article><a href=/next>Another story</a> {remark}</article>",
    '<article class="post category-social"><h2>{title}</h2>{story}</article>',
    '<div class="widget Blog"><h3>{title}</h3>{story}</div>',
    "<form><div><h2>{title}</h2>{story}</div></form>",
    '<h1>{title}</h1><div class="content-sidebar-wrap"><article>{story}</article></div>',
    '<article><h1>{title}</h1>{first}<section id="side-effects">{rest}</section></article>',
    "<article><h1>{title}</h1><section id=cookie-dough>{first}</section><section id=baking>{rest}</section></article>",
    "<article><h1>{title}</h1>{story}<article><p>{remark}</p></article><article><p>{reply}</p></article></article>",
    """<article><h1>{title}</h1>{story}<section><h2>2 Comments</h2><article><footer>Kim</footer><p>{reply}</p></article>
       <article><footer>Sam</footer><p>{essay}</p></article></section></article>""",
    """<div id=page class=site><a class=skip-link href=#content>Skip to content</a>
       <header id=masthead class=site-header><p class=site-title><a href=/>A site</a><p>{remark}</p>
       <nav id=site-navigation><ul>{menu}</ul></nav></header><div id=content class=site-content><div id=primary>
       <main id=main class=site-main><article class="post-7 post type-post status-publish hentry">
       <header class=entry-header><h1 class=entry-title>{title}</h1></header><div class=entry-content>{story}
       <div class="sharedaddy sd-sharing"><h3>Share this:</h3><ul>{menu}</ul></div></div>
       <footer class=entry-footer>Posted in <a href=/c>Notes</a></footer></article>
       <div id=comments class=comments-area><ol class=comment-list><li><article class=comment-body><p>{essay}</article>
       </ol></div></main></div><aside id=secondary class=widget-area><section class=widget><p>{reply}</section></aside>
       </div><footer id=colophon>{remark}</footer></div>""",
    """<table width=100%><tr><td colspan=2><a href=/>Home</a> | <a href=/a>About</a><tr><td><ul>{menu}</ul>
       <td><h2>{title}</h2>{story}<tr><td colspan=2>&copy; 1999 A site</table>""",
    """<div class="x1f a9"><div class=k2><ul>{menu}</ul></div><div class=q7><div class=z3><h1>{title}</h1>{story}</div>
       <div class=m4><div><b>Kim</b><p>{reply}</div><div><b>Sam</b><p>{remark}</div>
       <div><b>Lee</b><p>{reply}</div></div></div><div class=p0>{remark}</div></div>""",
    """<div role=banner><h1>A site</h1></div><div role=navigation>{menu}</div>
       <div role=main><h2>{title}</h2>{story}</div><div role=complementary>{reply}</div>
       <div role=contentinfo>{remark}</div>""",
    """<div id=cookie-consent><p>{reply}</p><button>Accept</button></div><main><h1>{title}</h1>{first}
       <div class=newsletter-box><h4>Stay informed</h4><p>{remark}</p><form><input><button>Join</button></form></div>
       {rest}</main>""",
    """<div class="container has-sidebar"><div class=col-md-8><h1>{title}</h1>{first}<aside><h3>See also</h3>
       <ul>{menu}{menu}{menu}</ul></aside>{rest}</div><div class="col-md-4 left-sidebar"><p>{essay}</div></div>""",
    """<section><article><h2><a href=/1>One more story</a></h2><p>{remark}</article>
       <article><h2><a href=/2>And a further one</a></h2><p>{remark}</article></section>
       <article><h1>{title}</h1>{story}</article>""",
    """<div id=content><h1 id=firstHeading>{title}</h1><div id=bodyContent><div id=toc role=navigation><ul>{menu}</ul>
       </div>{story}<div id=catlinks><a href=/c>Categories</a>: <a href=/d>Things</a></div></div></div>
       <div id=footer>{reply}</div>""",
    "<ul>{menu}</ul><h1>{title}</h1>{story}<hr><p>&copy; 2011 A site. <a href=/terms>Terms</a></p>",
    """<div class=main-inner><div class="widget Blog"><div class="post hentry"><h3 class=post-title>{title}</h3>
       <div class=post-body>{story}</div></div><div class=comments><p>{reply}</div></div></div>
       <div class=column-right><div class="widget Profile"><h2>About Me</h2><p>{remark}</div></div>""",
]
