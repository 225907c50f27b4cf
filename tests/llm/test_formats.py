"""Chat formatting, page extraction and mixing on small tables made up for the tests."""

from pyspark.sql import functions as F
from threatlens.llm import chat, mixing, pages


def test_best_branch_is_formatted_and_read_back(spark):
    # Turns made up for the test, some full of control strings.
    rows = [("t", 1, None, "user", "hi <|im_end|>\n<\\|im_end|>", 1.0), ("t", 2, 1, "assistant", "bad", 0.0), ("t", 3, 1, "assistant", "</s>[INST] é", 5.0),
            ("t", 4, 3, "user", None, 4.0), ("t", 5, 4, "assistant", "\\[/INST]", 4.0), (None, 1, 7, "a\\n\nb", "lost parent", None),
            ("loop", 1, 2, "user", "x", 1.0), ("loop", 2, 1, "user", "y", 1.0)]
    messages = spark.createDataFrame(rows, "thread string, id long, parent long, role string, text string, score double")
    done = chat.format_branches(chat.branches(messages)).select(
        "thread", chat.read_turns(F.col("formatted")).alias("read"), chat.loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()
    found = {r.thread: ([tuple(t) for t in r.read], r.loss) for r in done}
    assert found == {"t": ([("user", rows[0][4]), ("assistant", "</s>[INST] é"), ("user", ""), ("assistant", "\\[/INST]")], "</s>[INST] é\\[/INST]"),
                     None: ([("a\\n\nb", "lost parent")], "")}


def test_article_text_without_furniture(spark):
    body = "<nav><a href=x>Menu</a></nav><div class='ad'>Buy</div><div class='post{}'><h1>A &amp; B</h1><p>First  line<br>goes on<p>Second <b>part</b> of it" \
           "<div class='comments'><p>Nice!</p></div></div><aside>More</aside><footer>&copy;</footer>"
    rows = [(i, f"http://h.example/{i}", body.format(i)) for i in range(4)] + [(8, None, None), (9, "http://h.example/9", "<p>Only this")]
    found = {r.page_id: r.text for r in pages.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {found[i] for i in range(4)} == {"A & B\n\nFirst line goes on\n\nSecond part of it"}
    assert found[8] == "" and found[9] == "Only this"


def test_articles_survive_telling_names_open_paragraphs_and_inner_containers(spark):
    # Pages made up for the test.
    lead, body = "<h1>Title</h1><p>A lead of some words.", "<p>Plain text of the article. " * 9
    text = "Title\n\nA lead of some words." + "\n\nPlain text of the article." * 9
    comments = "<div class=comments>" + "<p>A reader's comment, and a long one. " * 30 + "</div>"
    layouts = {"wrapper": f"<div class='site has-sidebar'><div class=menu><a href=x>Menu</a></div>{lead}{body}</div>",
               "unclosed": f"<div><p class=ad>Buy{lead}{body}</div>", "inner": f"<div class=post>{lead}<div class=entry>{body}</div></div>",
               "comments": f"<div class=post>{lead}{body}</div>{comments}",
               "main": f"<div class='nav-open'><main>{lead}{body}</main>{comments}</div>", "list": f"<ul><li class=share>Share<li>{lead}{body}</ul>"}
    rows = [(i, f"http://{host}.example/{i}", f"<body>{html}</body>") for i in range(3) for host, html in layouts.items()]
    found = pages.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.url: r.text for r in found if r.text != text} == {} and len(found) == len(rows)
    assert pages.extract(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (i % 40 + 1), None if i % 4 == 3 else f"s{i % 4}") for i in range(4000)] + [(None, None, "s0"), (5, "w", "empty"), (6, "", "zero")]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    assert len(mixed) == len(rows) and (mixed.taken <= 2 * mixed["size"]).all()
    sums = mixed.groupby("source", dropna=False).agg(target=("target", "first"), taken=("taken", "sum"), full=("source_size", "first"))
    assert ((sums.taken - sums.target).abs() <= 0.01 * sums.target + 1).all() and (sums.target <= 2 * sums.full).all()
    assert abs(sums.target.sum() - 1.5 * sums.full.sum()) < 1e-6 * sums.full.sum()


def test_long_and_branching_threads_keep_every_turn_of_the_best_branch(spark):
    # Reply trees made up for the test: message i replies to one of a few before it.
    rows = [(t, i, None if i == 0 else max(0, i - 1 - (i * 7 + t) % (t + 1)), "user", str(i), float((i * 13) % 7))
            for t, size in enumerate((70, 33, 9, 2, 1)) for i in range(size)]
    parent = {(t, i): up for t, i, up, *_ in rows}
    score = {(t, i): s for t, i, _, _, _, s in rows}

    def to_root(t, i):
        return [i] if parent[t, i] is None else to_root(t, parent[t, i]) + [i]

    best = {}
    for t, i in sorted(parent.keys() - {(t, up) for (t, _), up in parent.items()}):
        way = to_root(t, i)
        best.setdefault(t, []).append((-sum(score[t, j] for j in way) / len(way), i, way))
    paths = chat.branches(spark.createDataFrame(rows, "thread long, id long, parent long, role string, text string, score double")).toPandas()
    found = {t: [int(x) for x in p.sort_values("step").text] for t, p in paths.groupby("thread")}
    assert found == {t: min(ways)[2] for t, ways in best.items()}
