"""The command-line jobs over real text files."""

import os

from quarry.cli import run

SEP = "\u000e"


def write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("".join(x + "\n" for x in lines))


def test_sequence_methods(spark, tmp_folder):
    write(f"{tmp_folder}/in/p.txt", ["sp|X1|aÄAAAACG", "sp|X2|bÄMKKKKKC", "no delimiter", "sp|X3|cÄACG"])
    stats = run(["sequences", "stats", f"{tmp_folder}/in", f"{tmp_folder}/stats"], spark)
    assert [r["residue"] for r in stats.orderBy("rank").collect()] == ["M", "G", "C", "A", "K"]
    # An unknown method warns and runs the repeats report.
    reps = run(["sequences", "bogus", f"{tmp_folder}/in", f"{tmp_folder}/reps"], spark)
    assert [(r["rank"], r["accession"], r["longest_run"]) for r in reps.orderBy("rank").collect()] == [
        (1, "X2", 5), (2, "X1", 4), (3, "X3", 1)]
    assert spark.read.parquet(f"{tmp_folder}/reps/quarantine").count() == 1


def test_means_and_wordcount(spark, tmp_folder):
    # Made-up flat review lines; the last one is deliberately malformed.
    rows = [["1", "t", "1", "7", "p", "0/0", "5.0", "1", "s", "x y"], ["1", "t", "1", "2", "p", "0/0", "4.0", "1", "s", "x"],
            ["2", "t", "1", "7", "p", "0/0", "1.0", "1", "s", '"q']]
    write(f"{tmp_folder}/flat/a.txt", [SEP.join(r) for r in rows] + ["bad" + SEP + "row"])
    means = {r["product_id"]: r["mean_text"] for r in run(["means", f"{tmp_folder}/flat", f"{tmp_folder}/means"], spark).collect()}
    assert means == {1: "4.50", 2: "1.00"}
    assert spark.read.parquet(f"{tmp_folder}/means/quarantine").count() == 1
    write(f"{tmp_folder}/text/a.txt", ["a b\r", "b\tc"])
    counts = run(["wordcount", "whitespace", f"{tmp_folder}/text", f"{tmp_folder}/wc"], spark)
    assert {r["word"]: r["count"] for r in counts.collect()} == {"a": 1, "b": 2, "c": 1}
    lines = spark.read.text(f"{tmp_folder}/wc/hadoop").collect()
    assert sorted(r["value"] for r in lines) == ["a\t1", "b\t2", "c\t1"]


def test_closest_sequences_and_fit_blocks(spark, tmp_folder):
    # Made-up sequences: the first query has one residue changed and one left out.
    known = ["MKTAYIAKQRQISFVKSHFSRQLEERLGLIEVQAPILSRVGDGTQDNLSGAEKAVQVKVKALPD", "ACDEFGHIKLMNPQRSTVWY" * 4]
    write(f"{tmp_folder}/known/p.txt", [f"sp|X{i}|aÄ{s}" for i, s in enumerate(known)])
    write(f"{tmp_folder}/queries/q.txt", ["aÄ" + known[1][:30] + "A" + known[1][31:60] + known[1][61:], "bÄ" + known[0][::-1], "none"])
    found = run(["closest-sequences", f"{tmp_folder}/queries", f"{tmp_folder}/known", f"{tmp_folder}/closest"], spark).collect()
    assert [tuple(r) for r in found] == [(0, 1, 2)]
    assert spark.read.parquet(f"{tmp_folder}/closest/query-quarantine").count() == 1
    # Made-up reviews: users 0 to 4 and 10 to 14 all rate, and who rates last is new to the model.
    rows = [[str(i % 7), "t", "1", str(i % 5 if i % 10 < 6 else 10 + i % 5), "p", "0/0", "4.0", "1", "s", "x"] for i in range(200)]
    write(f"{tmp_folder}/flat/a.txt", [SEP.join(r) for r in rows])
    lists = run(["new-user-recommendations", f"{tmp_folder}/flat", f"{tmp_folder}/lists", "--blocks", "2"], spark)
    assert lists.where("user_id < 10").isEmpty()
