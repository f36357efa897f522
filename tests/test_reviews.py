"""Flat review checks, rating statistics, dump parsing and ids on hand-made rows."""


from quarry.functions.checks import REVIEW_CELLS
from quarry.operators import etl, reviews
from quarry.sources import dump

FLAT_SCHEMA = "line_id bigint, " + ", ".join(f"{c} string" for c in REVIEW_CELLS)


def flat(spark, rows):
    full = []
    for i, (product, user, score, *rest) in enumerate(rows):
        cells = {"product": product, "user": user, "score": score, "time": "946684800",
                 "title": "t", "price": "1.0", "profile_name": "p", "helpfulness": "0/0", "summary": "s", "text": "x"}
        if rest:
            cells.update(rest[0])
        full.append((i, *[cells[c] for c in REVIEW_CELLS]))
    return spark.createDataFrame(full, FLAT_SCHEMA)


def test_means_match_hand_values(spark):
    df = flat(spark, [("9", "7", "5.0"), ("9", "2", "4.0"), ("1", "7", "1.0"), ("9", "5", "3.0"), ("3", "2", "2.0")])
    ratings = reviews.rating_triples(df)
    means = {r["product_id"]: r["mean_rating"] for r in reviews.product_means(ratings).collect()}
    assert means == {9: 4.0, 1: 1.0, 3: 2.0}
    mm = reviews.mean_of_means(reviews.product_means(ratings)).first()
    assert abs(mm["mean_of_means"] - 7 / 3) < 1e-12 and mm["product_count"] == 3
    assert reviews.global_mean(ratings).first()["mean_rating"] == 3.0


def test_half_up_text_is_exact(spark):
    # 2.125 rounds up to 2.13 although its double neighbours straddle the tie.
    df = flat(spark, [("1", "1", "2.0"), ("1", "2", "2.25"), ("1", "3", "2.125"), ("1", "4", "2.125"), ("2", "1", "4")])
    got = {r["product_id"]: r["mean_text"] for r in reviews.formatted_product_means(reviews.rating_triples(df)).collect()}
    assert got == {1: "2.13", 2: "4.00"}


def test_numbers_too_large_to_count_are_listed(spark):
    huge = "9" * 30
    df = flat(spark, [
        ("1", "2", "3.0"),
        ("1", "2", "3.0", {"time": huge, "helpfulness": f"1/{huge}"}),
        ("1", "2", "3.0", {"time": "9" * 17, "helpfulness": f"{huge}/{huge}"}),
        ("1", "2", "3.0", {"time": "soon", "helpfulness": "many"}),
        ("1", "2", "3.0", {"time": None, "helpfulness": None}),
    ])
    found = {c: sorted(r["line_id"] for r in reviews.out_of_range(df, c).collect()) for c in ("time", "date", "helpfulness")}
    assert found == {"time": [1], "date": [1, 2], "helpfulness": [1, 2]}
    assert reviews.monthly_counts(df).first()["review_count"] == 1
    assert reviews.helpfulness_by_product(df).first()["review_count"] == 1


def test_quarantine_reasons_in_order(spark):
    df = flat(spark, [
        ("1", "2", "3.0"),
        (None, "2", "3.0"),
        ("-1", "2", "3.0"),
        ("12345678901", "2", "3.0"),
        ("1", "unknown", "3.0"),
        ("1", "2", "0.0"),
        ("1", "2", "NaN"),
        ("1", "2", "4,0"),
        ("1", "2", " 3.0", {"time": "1.2e9"}),
        ("1", "2", "5.0", {"text": "two\nlines"}),
        (" 7 ", "2", "5.00"),
        ("1", "2", "5.01"),
    ])
    got = {r["line_id"]: r["reason"] for r in reviews.review_quarantine(df).collect()}
    assert got == {1: "short", 2: "product", 3: "product", 4: "user", 5: "score", 6: "score", 7: "score",
                   8: "time", 9: "delimiter", 11: "score"}
    kept = [r["line_id"] for r in reviews.rating_triples(df).orderBy("line_id").collect()]
    assert kept == [0, 8, 9, 10]


def test_late_rows(spark):
    day = 86_400
    times = [100 * day, 101 * day, 50 * day, 102 * day, 80 * day, 72 * day]
    df = flat(spark, [("1", "1", "3.0", {"time": str(t)}) for t in times])
    got = {r["line_id"]: r["lag_days"] for r in reviews.late_rows(df).collect()}
    # 50 days is 51 behind 101; 80 is 22 behind 102; 72 is exactly 30 behind, which is not late.
    assert got == {2: 51.0}


def dump_lines(spark, files):
    rows = [(name, i, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file string, line_no bigint, line string")


# A small made-up dump: CRLF, a whitespace separator, repeated blank lines, no final
# separator, a line without a colon, a value holding a colon and one starting with a quote.
DUMP = {
    "a.txt": ["product/productId: B9\r", "review/userId: U7\r", "review/score: 5.0\r", "\r",
              "product/productId: B9", "review/userId: U2", "review/text:   a: b  ", "", "", "  ",
              "product/productId: B1", "no colon here", "review/userId: U7", "review/score: \"1.0"],
    "b.txt": ["\t", "product/productId: B9", "review/userId: U5", "review/score: 3.0", "",
              "product/productId: B3", "review/userId: U2", "review/score: 2.0", ""],
}


def test_dump_records_and_quarantine(spark):
    labelled = dump.dump_lines_with_records(dump_lines(spark, DUMP))
    recs = {r["record_no"]: r for r in dump.review_records(labelled).collect()}
    assert sorted(recs) == [0, 1, 2, 3, 4]
    assert (recs[0]["file"], recs[0]["first_line_no"]) == ("a.txt", 0)
    assert [tuple(f) for f in recs[1]["fields"]] == [("product/productId", "B9"), ("review/userId", "U2"), ("review/text", "a: b")]
    assert (recs[2]["first_line_no"], len(recs[2]["fields"])) == (10, 3)
    assert recs[2]["fields"][2]["value"] == '"1.0'
    assert (recs[3]["file"], recs[3]["first_line_no"]) == ("b.txt", 1)
    bad = dump.dump_bad_lines(labelled).collect()
    assert [(r["file"], r["line_no"], r["record_no"]) for r in bad] == [("a.txt", 11, 2)]


def test_dump_records_do_not_depend_on_blocks(spark):
    lines = dump_lines(spark, DUMP)
    cols = ["record_no", "file", "first_line_no", "fields"]

    def records(block_rows):
        labelled = dump.dump_lines_with_records(lines, block_rows=block_rows)
        return sorted(map(str, dump.review_records(labelled).select(*cols).collect()))

    assert records(2) == records(3) == records(1 << 16)


def test_first_seen_ids(spark):
    records = dump.review_records(dump.dump_lines_with_records(dump_lines(spark, DUMP)))
    ids = {(r["kind"], r["value"]): r["id"] for r in etl.number_first_seen(etl.first_seen_values(records)).collect()}
    assert ids == {("product", "B9"): 0, ("product", "B1"): 1, ("product", "B3"): 2,
                   ("user", "U7"): 0, ("user", "U2"): 1, ("user", "U5"): 2}


def test_first_seen_ids_continue_a_dictionary(spark):
    records = dump.review_records(dump.dump_lines_with_records(dump_lines(spark, DUMP)))
    base = spark.createDataFrame([("product", "B3", 0, 0), ("user", "U9", 0, 0)], "kind string, value string, id int, first_record_no bigint")
    ids = {(r["kind"], r["value"]): r["id"] for r in etl.number_first_seen(etl.first_seen_values(records), base).collect()}
    assert ids[("product", "B3")] == 0 and ids[("product", "B9")] == 1 and ids[("product", "B1")] == 2
    assert ids[("user", "U9")] == 0 and ids[("user", "U7")] == 1


def test_duplicate_groups(spark):
    # Made-up rows: three copies, two copies with a null cell, and a near copy.
    base = ("1", "t", "1.0", "7", "p", "0/0", "5.0", "9", "s", "x")
    rows = [(0, *base), (1, *base), (2, "1", "t", "1.0", "7", "p", "0/0", "5.0", "9", "s", "x "),
            (3, *base[:9], None), (4, *base[:9], None), (5, *base)]
    df = spark.createDataFrame(rows, FLAT_SCHEMA)
    want = [(0, 3, [0, 1, 5]), (3, 2, [3, 4])]
    assert sorted(map(tuple, reviews.duplicate_groups(df).collect())) == want


def test_encode_ids(spark, tmp_folder):
    records = dump.review_records(dump.dump_lines_with_records(dump_lines(spark, DUMP)))
    etl.number_first_seen(etl.first_seen_values(records)).write.parquet(f"{tmp_folder}/dictionary")
    dictionary = spark.read.parquet(f"{tmp_folder}/dictionary")
    layout = [("product/productId", "product_id", "STRING"), ("review/userId", "user_id", "STRING")]
    flat = etl.flat_reviews(records, layout)

    def encoded():
        return sorted(map(tuple, etl.encode_ids(flat, dictionary).select("record_no", "product_id", "user_id").collect()))

    assert encoded() == [(0, 0, 0), (1, 0, 1), (2, 1, 0), (3, 0, 2), (4, 2, 1)]


def test_formatted_means_keep_all_decimals(spark):
    df = spark.createDataFrame([(1, 2.00499999999999), (2, 2.005)], "product_id int, rating double")
    got = {r["product_id"]: r["mean_text"] for r in reviews.formatted_product_means(df).collect()}
    assert got == {1: "2.00", 2: "2.01"}
