import random
import time

from crossfoot.llm.spans import replace_spans
from tests.llm import plain

SCHEMA = "text string, spans array<struct<start: long, end: long, replacement: string>>"


def replaced(spark, cases: list[tuple]) -> list[str | None]:
    df = spark.createDataFrame(cases, SCHEMA)
    return [
        row.text
        for row in df.select(replace_spans(df.text, df.spans).alias("text")).collect()
    ]


def test_adjacent_nested_and_overlapping_spans_match_reference(spark):
    rng, cases = random.Random(6), []
    for _ in range(300):
        text = "".join(rng.choices("ab é😀\ufeff\ufffe\x00\n", k=12))
        spans = [
            (*sorted(rng.sample(range(13), 2)), f"<{i}>")
            for i in range(rng.randint(0, 4))
        ]
        cases.append((text, sorted(spans, key=lambda span: span[0])))
    expected = [plain.spliced(*case) for case in cases]
    assert replaced(spark, [*cases, (None, []), ("a", None)]) == [*expected, None, "a"]


def test_replaces_many_spans_in_one_text_within_time_limit(spark):
    spans = [(10 * i + 2, 10 * i + 9, "x") for i in range(100_000)]
    start_time = time.monotonic()
    assert replaced(spark, [("é private " * 100_000, spans)]) == ["é x " * 100_000]
    assert time.monotonic() - start_time < 30
