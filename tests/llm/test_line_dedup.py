from collections import defaultdict

from pyspark.sql import functions as F

from tradecast.llm.line_dedup import LineRuns, drop_repeated_lines

BLANK = " \t\n\v\f\r"
LICENCE = "This text may be shared under the terms given below, by anyone."
NOTICE = "Äll rights to this page belong to the people who wrote it 你"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANK))


def expected(rows, least_length=40, least_documents=5):
    """(id, text, lines, dropped lines) by a plain reading of the rule."""
    found = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= least_length and i is not None:
                found[key(line)].add(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        stay = [x for x in lines if len(found[key(x)]) < least_documents or max(found[key(x)]) == i]
        out.append((i if i is not None else -1, "\n".join(stay), len(lines), len(lines) - len(stay)))
    return sorted(out)


def found(df):
    return sorted((-1 if r.doc_id is None else r.doc_id, r.text, r.n_lines, r.n_dropped) for r in df.collect())


ROWS = ([(i, f"own line {i}\n  {LICENCE.upper()} \r\n\n{LICENCE}\nend") for i in range(7)]
        + [(i, f"{NOTICE}\n" + "short\n" * i) for i in range(10, 15)]
        + [(i, "a line that only four documents have, so it stays") for i in range(20, 24)]
        + [(30, None), (31, ""), (32, "\n"), (33, LICENCE), (None, LICENCE), (None, None),
           (40, (LICENCE + "\n") * 20_000 + "x" * 100_000)])


def test_equals_a_plain_reading(spark):
    docs = spark.createDataFrame(ROWS, "doc_id int, text string").withColumn("line", F.lit("own"))
    assert found(drop_repeated_lines(docs)) == expected(ROWS)
    assert found(drop_repeated_lines(docs, batches=2, least_length=5)) == expected(ROWS, least_length=5)


def test_rows_that_repeat_an_id_are_one_document(spark):
    rows = [(1, LICENCE), (1, LICENCE), (1, f"other\n{LICENCE}"), (2, LICENCE), (3, LICENCE), (4, LICENCE)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert found(drop_repeated_lines(docs)) == expected(rows)
    rows += [(5, LICENCE), (5, LICENCE), (5, f"{LICENCE}\nother")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert found(drop_repeated_lines(docs)) == expected(rows)


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_runs_are_merged_by_levels_and_lines_keep_their_first_holder(spark):
    runs = LineRuns(spark, buckets=3, fan_out=2)
    for batch in range(7, 0, -1):
        claims = spark.createDataFrame([(bytes([n]), batch) for n in range(20) if n % batch == 0],
                                       "line binary, holder int")
        runs.add(claims)
    assert [len(level) for level in runs.levels] == [1, 1, 1]
    holders = {r.line[0]: r.holder for r in runs.holders().collect()}
    assert holders == {n: max(b for b in range(1, 8) if n % b == 0) for n in range(20)}
    assert runs.holders().count() == 20
    runs.close()
