import random
import re
from collections import Counter

from fleetledger.llm.quality import (
    QualityRules,
    evaluate_quality,
    filter_and_strip_boilerplate,
)
from fleetledger.llm.queries import quality_verdicts
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_extra_columns,
)
from tests.support import LARGE_DATA_CONF, assert_rows, read_rows, settings

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_quality_metrics(text: str) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_sample_metrics_match_reference_and_valid_documents_are_kept(spark, sample):
    result = quality_verdicts(spark, sample)
    expected = [
        (row["doc_id"], *reference_quality_metrics(row["text"]))
        for row in read_rows(sample, "documents")
    ]
    assert_rows(result.select("doc_id", *METRIC_COLUMNS), expected)
    assert result.filter("base_failed AND kept").isEmpty()
    assert (
        result.filter("kept").count() > 0.98 * result.filter("NOT base_failed").count()
    )


def test_edge_case_and_repetitive_rows(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", "a\n", "#|\t", "\n", " \n", "é "]
    rows = [
        *EDGE_CASE_ROWS,
        *[(n, "".join(rng.choices(fragments, k=n)), f"s{n}") for n in range(90)],
    ]
    result = evaluate_quality(
        with_extra_columns(
            make_documents_df(spark, rows), "doc_key host lines n_words kept"
        )
    )
    expected = [
        (doc_id, "doc_key", "host", *reference_quality_metrics(text or ""))
        for doc_id, text, _ in rows
    ]
    assert_rows(result.select("doc_id", "doc_key", "host", *METRIC_COLUMNS), expected)


def test_counts_boilerplate_per_host_and_drops_mostly_boilerplate_documents(spark):
    footer = generate_text(0, 40)
    rows = [
        (
            n,
            f"{generate_text(n, 30)}\n{footer.upper() if n % 2 else footer}  page {n}",
            "shop",
        )
        for n in range(1, 6)
    ]
    rows += [
        (6, f"{footer} page 6\n{generate_text(6, 12)}", "shop"),
        (7, f"{generate_text(7, 12)}\n{footer} page 7", "blog"),
    ]
    rows += [(n, generate_text(n, 30), "shop") for n in range(10, 20)]
    rows += [
        (n, f"{generate_text(n, 30)}\nfive documents have this line", "shop")
        for n in (*range(20, 25), 24, 24)
    ]
    rows += [
        (n, f"most of a small host\n{generate_text(n, 50)}\nmost of a small host", None)
        for n in range(30, 34)
    ]
    with settings(spark, LARGE_DATA_CONF):
        evaluated = evaluate_quality(
            make_documents_df(spark, rows), rules=QualityRules(max_line_documents=5)
        )
    docs_with_boilerplate = evaluated.filter("n_boilerplate_words > 0").select(
        "doc_id", "boilerplate_lines", "n_boilerplate_words", "kept"
    )
    expected = [(n, [1], 42, True) for n in range(1, 6)] + [
        (n, [0, 2], 10, True) for n in range(30, 34)
    ]
    assert_rows(docs_with_boilerplate, [*expected, (6, [0], 42, False)])
    texts = dict(
        filter_and_strip_boilerplate(evaluated).select("doc_id", "text").collect()
    )
    assert (texts[1], texts.get(6), texts[7], texts[30]) == (
        generate_text(1, 30),
        None,
        rows[6][1],
        generate_text(30, 50),
    )


def test_empty_input(spark):
    assert (
        filter_and_strip_boilerplate(
            evaluate_quality(make_documents_df(spark, []))
        ).collect()
        == []
    )


def test_rejects_empty_and_null_texts(spark):
    assert_rows(
        evaluate_quality(make_documents_df(spark, [(1, ""), (2, None)])).select(
            "n_words", "kept"
        ),
        [(0, False)] * 2,
    )
