"""Sequence records, runs, composition and FASTA parsing on hand-made entries."""


from quarry.operators import sequences
from quarry.sources import fasta
from quarry.sources.sequences import sequence_records

# Three entries; the first header holds a comma, sequences wrap over lines.
FASTA = [">sp|X1|ONE first, with a comma", "AAAA", "CG", ">sp|X2|TWO", "MKKK", "KKC", ">sp|X3|THREE", "ACG"]


def fasta_df(spark, files):
    rows = [(f, i, line) for f, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file string, line_no bigint, line string")


def flat_df(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string")


def test_fasta_entries_keep_every_residue(spark):
    entries = fasta.fasta_entries(fasta_df(spark, {"p.fasta": FASTA}))
    got = {r["entry_no"]: (r["header"], r["sequence"]) for r in entries.collect()}
    assert got == {0: ("sp|X1|ONE first, with a comma", "AAAACG"), 1: ("sp|X2|TWO", "MKKKKKC"), 2: ("sp|X3|THREE", "ACG")}


def test_fasta_odd_lines(spark):
    lines = ["junk before", ">h1 \r", "ab c*\r", "", ">h2", ">h3|X", "QQ"]
    for block_rows in (1, 2, 1 << 16):
        got = {r["entry_no"]: (r["header"], r["sequence"]) for r in fasta.fasta_entries(fasta_df(spark, {"f": lines}), block_rows).collect()}
        assert got == {0: ("h1", "abc*"), 1: ("h2", ""), 2: ("h3|X", "QQ")}


def test_runs_and_legacy_runs(spark):
    seqs = {"AAAACG": (4, 4), "MKKKKKC": (5, 4), "ACG": (1, 1), "AAAB": (3, 3), "BAAA": (3, 2), "": (0, 0), "aA": (1, 1)}
    df = flat_df(spark, [f"sp|X{i}|NÄ{s}" for i, s in enumerate(seqs)])
    recs, _ = sequence_records(df)
    got = {r["line_id"]: r["longest_run"] for r in sequences.longest_runs(recs).collect()}
    legacy = {r["line_id"]: r["legacy_run"] for r in sequences.legacy_runs(recs).collect()}
    for i, (want, want_legacy) in enumerate(seqs.values()):
        assert (got[i], legacy[i]) == (want, want_legacy)


def test_records_accessions_and_quarantine(spark):
    lines = ["sp|A1|xÄMKÄextra", "nopipeÄAC", "sp|A2Ä", "header, no separator", "a|b|c|ÄZ"]
    recs, bad = sequence_records(flat_df(spark, lines))
    got = {r["line_id"]: (r["header"], r["sequence"]) for r in recs.collect()}
    assert got == {0: ("sp|A1|x", "MK"), 1: ("nopipe", "AC"), 2: ("sp|A2", ""), 4: ("a|b|c|", "Z")}
    assert [r["line_id"] for r in bad.collect()] == [3]
    acc = {r["line_id"]: r["accession"] for r in sequences.with_accessions(recs).collect()}
    assert acc == {0: "A1", 1: None, 2: "A2", 4: "b"}


def test_composition_and_report(spark):
    df = flat_df(spark, ["sp|X1|aÄAAAACG", "sp|X2|bÄMKKKKKC", "sp|X3|cÄACG"])
    recs, _ = sequence_records(df)
    freqs = sequences.residue_frequencies(sequences.residue_counts(recs))
    report = [(r["rank"], r["residue"], r["count"], r["frequency_text"]) for r in sequences.stats_report(freqs).orderBy("rank").collect()]
    # G is exactly 0.125 of the 16 residues and rounds half up to 0.13.
    assert report == [(1, "M", 1, "0.06"), (2, "G", 2, "0.13"), (3, "C", 3, "0.19"), (4, "A", 5, "0.31"), (5, "K", 5, "0.31")]


def test_top_by_breaks_ties(spark):
    df = flat_df(spark, ["sp|B|xÄKKK", "sp|A|xÄQQQ", "nopipeÄWWWWWW", "sp|C|xÄA", "sp|A|yÄPPP"])
    recs, _ = sequence_records(df)
    top = [(r["rank"], r["line_id"], r["accession"]) for r in sequences.top_by(sequences.longest_runs(recs), "longest_run", 3).collect()]
    assert top == [(1, 1, "A"), (2, 4, "A"), (3, 0, "B")]


def test_residue_kmers(spark):
    from quarry.operators.sequences import residue_kmer_counts

    df = spark.createDataFrame([("AAAAC",), ("AAa",), ("AC",), ("",), (None,)], "sequence string")
    got = dict(map(tuple, residue_kmer_counts(df).collect()))
    assert got == {"AAA": 2, "AAC": 1, "AAa": 1}
