import pytest

from tests.compare import collect_records, collect_sorted_tuples
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, table
from tickmood.llm.extraction import extract_host
from tickmood.llm.lines import strip_boilerplate, without_boilerplate


def make_pages_df(spark, *texts_and_hosts):
    return table(
        spark,
        "documents",
        [(n, text, None, host) for n, (text, host) in enumerate(texts_and_hosts)],
    )


@pytest.mark.parametrize("plan", ["as_if_large", "nothing_fits"])
def test_boilerplate_is_detected_per_host(spark, request, plan):
    request.getfixturevalue(plan)
    big_host_pages = [
        (
            (
                f"Menu\r\n\nbody {n}"
                if n < 6
                else f"Tie\nTie\nbody {n}" if n < 11 else None
            ),
            "big",
        )
        for n in range(20)
    ]
    other_pages = [
        (" Menu \nother", "small"),
        ("Menu\nhomeless", None),
        ("Menu\nhomeless", None),
    ]
    docs = make_pages_df(spark, *big_host_pages, *other_pages)
    stripped = dict(
        collect_sorted_tuples(
            strip_boilerplate(docs, ratio=0.25, min_pages=2), "row.doc_id", "text"
        )
    )
    assert [stripped[n] for n in range(6)] == [f"\nbody {n}" for n in range(6)]
    assert [stripped[n] for n in range(6, 23)] == [
        text for text, _ in big_host_pages[6:] + other_pages
    ]


def test_accepts_host_extracted_from_url(spark):
    docs = make_pages_df(
        spark,
        ("a\nb", "https://One.test/x"),
        ("a\nc", "http://me@one.test:80/y"),
        ("a", "http://two.test"),
    )
    assert collect_sorted_tuples(
        strip_boilerplate(docs, extract_host("source"), min_pages=2), "text"
    ) == [("a",), ("b",), ("c",)]


def test_drops_boilerplate_only_pages_and_preserves_other_columns(spark):
    docs = make_pages_df(
        spark, *[("Menu\n", "a")] * 5, ("Menu\nbody é", "a"), ("", "a"), (None, "a")
    )
    cleaned_df = without_boilerplate(docs)
    assert cleaned_df.dtypes == docs.dtypes
    assert collect_sorted_tuples(cleaned_df, "doc_id", "text", "n_chars") == [
        (5, "body é", 6),
        (6, "", 0),
        (7, None, None),
    ]
    assert all(
        row[name] == "extra"
        for row in collect_records(cleaned_df)
        for name in CONFLICTING_COLUMN_NAMES
    )


def test_handles_page_with_many_lines_in_linear_time(spark):
    body = "\n".join(map(str, range(200_000)))
    assert collect_sorted_tuples(
        without_boilerplate(
            make_pages_df(spark, *[("Menu", "a")] * 5, (f"{body}\nMenu", "a"))
        ),
        "text",
    ) == [(body,)]
