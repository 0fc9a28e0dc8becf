"""Exported titles read back unchanged."""

from crashlens.sources import export


def test_titles_read_back_unchanged(spark, tmp_path):
    titles = [None, "", "a, b", 'say "no"', "back\\slash", "two\nlines", " padded ", "naïve"]
    rows = spark.createDataFrame(list(enumerate(titles)), "n int, title string")
    export.write_csv(rows, str(tmp_path / "rows"))
    back = export.read_csv(spark, str(tmp_path / "rows"), rows.schema)
    assert {r.n: r.title for r in back.collect()} == dict(enumerate(titles))
    export.check_round_trip(rows, back)

