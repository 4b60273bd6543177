"""Pages with their main text marked, from which the extraction model learns.

The pages are made up.  Elements with the attribute ``content`` hold the article; inside them,
``noise`` marks what does not belong to it.  Everything else is page furniture.
"""

PAGES = (
    """<html><body><header class="site-header"><a href="/">The Harbour Post</a><nav class="menu main-menu"><ul><li><a href="/a">News</a></li>
    <li><a href="/b">Sport</a></li><li><a href="/c">Weather</a></li></ul></nav></header><div class="cookie-notice banner">We use cookies to improve
    this site. <button>Accept</button></div><article content><h1>Harbour bridge opens after ten years</h1><p>The new bridge over the harbour opened on
    Monday, ten years after the first plans were drawn and two years later than promised.</p><p>Thousands walked across it in the rain.</p>
    <h2>A long wait</h2><p>Work had stopped twice, once for lack of money and once because the river bed proved softer than the engineers had
    thought.</p><p>Yes.</p></article><aside class="sidebar related"><h3>Read more</h3><ul><li><a href="/1">Ferry prices rise</a></li><li><a href="/2">Old pier
    sold</a></li></ul></aside><section class="comments" id="comments"><h3>Comments</h3><div class="comment"><p>I have waited for this bridge since I was at
    school, and I will cross it tomorrow with my children.</p></div></section><footer class="site-footer">&copy; The Harbour Post. All rights
    reserved. <a href="/terms">Terms</a></footer></body></html>""",
    """<html><body><nav><ul><li><a href="/x">Home</a></li><li><a href="/y">Recipes</a></li><li><a href="/z">About</a></li></ul></nav><div class="ad">Buy two
    pans and get the third one free, only this week in all our shops.</div><article content><h1>Barley soup</h1><p>Soak the barley overnight. In the
    morning fry an onion slowly until it is soft and sweet, then add carrots.<p>Pour in the stock and wait.</p><ul><li>One cup of barley, washed in
    cold water</li><li>Two carrots</li></ul><p>Serve hot.</p></article><footer>&copy; soup.example. Written with care by the kitchen
    team.</footer></body></html>""",
    """<html><body><div id="header" class="top"><a href="/">Stargazer</a></div><div id="nav" class="navigation menu"><a href="/1">Planets</a> <a href="/2">Moons</a></div>
    <div id="main" class="content"><div class="post entry-content" content><h1>Seeing Saturn from a roof</h1><p>You need no dark sky to see the rings.
    A small telescope and a steady table will do, and so will a little patience.</p><blockquote>The first time I saw them I looked for the trick.</blockquote>
    <p>Wait until the planet stands high.</p><div class="advert promo" noise>Telescopes from 99 euros, delivered to your door tomorrow.</div><p>Then let your
    eye rest, and the gap in the rings appears for a moment before the air blurs it again.</p></div></div><div id="sidebar" class="widget"><h4>Popular</h4><p>Our
    twenty most read stories of the year, chosen by readers.</p><a href="/p">All stories</a></div><div id="comments" class="comment-list replies"><div class="comment reply"><p>Great
    article, I tried it yesterday and saw them at once.</p></div><form class="comment-form"><label>Your name</label><textarea>Write a reply</textarea></form></div>
    <div id="footer" class="bottom"><p>Copyright Stargazer. Contact us by letter or by phone on working days.</p></div></body></html>""",
    """<html><body><header><p>Town library, open every day from nine to five</p></header><main content><h1>How the catalogue works</h1><section><h2>Searching</h2><p>Type a
    name, a title or a few words from it. The catalogue looks for all of them and sorts what it finds by year.</p><table><tr><td>Books</td><td>on the first
    floor</td></tr></table></section><section><h2>Borrowing</h2><p>Bring your card.</p><pre>card number, then PIN</pre><ol><li>Lay the book on the grey plate and wait for the
    light to turn green.</li></ol></section></main><div class="newsletter subscribe signup"><p>Get our monthly letter with new books and events by mail.</p><form><input></form></div>
    <div class="share social"><a href="/s">Share</a></div><footer><ul><li><a href="/i">Imprint</a></li><li><a href="/j">Privacy</a></li></ul></footer></body></html>""",
    """<html><body><div class="notice alert">This site will be closed for repairs on Sunday night.</div><div class="breadcrumb breadcrumbs"><a href="/">Home</a> <a href="/g">Garden</a></div>
    <div class="article story text body" content><h1>Pruning an old apple tree</h1><p>Old trees want light. Take out what is dead, then what crosses, and stop before you have
    removed a quarter of the crown.</p><p>Do it in late winter.</p><figure><figcaption>The tree after three winters</figcaption></figure><p>The cuts close by
    themselves, so leave the paste in its tin.</p></div><div class="related recommended links"><h3>You may also like</h3><p>Ten tools that every gardener should own this
    spring.</p><a href="/t">See them</a></div><div class="sponsored ads advertisement"><p>Grow more with our liquid feed, now in larger bottles.</p></div><aside><p>Our gardener answers
    your questions every Friday.</p></aside><div class="popup modal consent"><p>Please agree to our terms before you read on.</p></div></body></html>""",
    """<html><body><table><tr><td><a href="/">Home</a> <a href="/n">News</a> <a href="/c">Contact</a></td></tr></table><table><tr><td><a href="/1">Boats</a><br><a href="/2">Nets</a></td>
    <td content><h1>Mending a net</h1><p>Lay the net flat and cut the torn meshes back to whole knots, so that the hole has clean edges on every side.</p><p>Then tie.</p><ul><li>A needle</li>
    <li>Tarred twine</li></ul><p>Pull each knot tight before you go on to the next, or the mesh will slip when the catch is heavy.</p></td></tr></table><table><tr><td>Copyright 2003</td><td>Last changed in May</td><td>Write to us</td></tr></table></body></html>""",
    """<html><body><header><a href="/">Daily Loaf</a></header><article content><h1>Bread without a machine</h1><p>Flour, water, salt and time are all that a good loaf wants, and of these time is the one that
    most people leave out.</p><ol><li>Mix</li><li>Wait</li></ol><ul><li>Rye</li><li>Wheat</li></ul><p>Bake it hot.</p><div class="comments" noise><h3>Comments</h3><div class="comment"><p>Mine was flat, but the second one rose well and my
    neighbours asked for more of it.</p></div><p>Thank you for this, I will try it on Sunday.</p></div></article><footer>All rights reserved.</footer></body></html>""",
    """<html><body><div class="top"><a href="/">Forum</a></div><main content><h1>A week on the canal</h1><p>We hired the boat in May, when the locks are quiet and the banks are full of young birds.</p><ul><li>Seven days</li><li>Forty
    locks</li></ul><p>Bring boots.</p><section class="responses" noise><h2>Responses</h2><p>We did the same trip last year and can only recommend it to everybody who likes to go slowly.</p><ul><li>Lovely pictures, thank you for
    them</li></ul></section><section class="reader-comments discussion" id="responses" noise><p>How much was the boat for the whole week, if you don't mind my asking?</p></section></main></body></html>""",
    """<html><body><nav><a href="/">Home</a></nav><article content><h1>The night train</h1><p>It leaves at ten and arrives before the bakers open, and in between there is nothing to do but sleep or look.</p>
    <div class="share social" noise><a href="/s">Share this</a></div><p>I looked.</p><aside class="related" noise><p>Three more journeys that you can make without an aeroplane this year.</p></aside><p>Near the border the
    heating failed and the guard brought blankets.</p><div class="newsletter signup" noise><p>Get a new journey by mail every other Friday.</p></div><div class="responses" noise><h3>Four responses</h3><p>The blankets are still
    the same ones, I can promise you that.</p><div class="response reply"><p>So is the guard.</p></div></div><section id="responses" class="discussion replies" noise><h2>Discussion</h2><p>Does it still stop at the lake in
    winter?</p><p>It does, but only if you tell the guard before midnight.</p></section></article><footer>Imprint</footer></body></html>""",
    """<html><body><div class="page"><div class="article" content><h1>Keeping bees in a city</h1><p>Cities are warm and full of flowers that nobody sprays, so bees do better there than in many fields.</p><p>Ask your neighbours
    first.</p><section class="responses" noise><p>Mine asked for honey, which seemed fair to all of us.</p></section><div id="comments" class="comment-list" noise><p>How high should the hive stand above the street?</p></div></div></div></body></html>""",
)
