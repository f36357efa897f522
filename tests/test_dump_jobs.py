"""Jobs from raw dumps to reports and recommendations, run from the command line."""

import os
import random

from quarry.cli import run


def made_up_reviews(n, seed):
    # Invented reviews; some ratings are out of range, some blocks lack a product, some lines have no colon.
    r = random.Random(seed)
    blocks = []
    for _ in range(n):
        code = r.choice(["B01", "B02", "B03", "b03", "", None])
        score = r.choice(["1.0", "2.0", "4.0", "5.0", "9.0", "none"])
        lines = [f"review/userId: A{r.randint(1, 9)}", f"review/score: {score}", "no colon here"]
        blocks.append((code, score, lines if code is None else [f"product/productId: {code}", *lines]))
    return blocks


def write(folder, name, blocks, age=0):
    os.makedirs(folder, exist_ok=True)
    path = f"{folder}/{name}"
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("\n".join("\n".join(lines) + "\n" for _, _, lines in blocks))
    if age:
        os.utime(path, (age, age))


def expected(blocks):
    report = {}
    for code, score, _ in blocks:
        if code is not None:
            n, ratings = report.setdefault(code, (len(report), [], []))[1:]
            n.append(1)
            ratings += [float(score)] if score in ("1.0", "2.0", "4.0", "5.0") else []
    return {(c, i, len(n), len(s), round(sum(s) / len(s), 9) if s else None) for c, (i, n, s) in report.items()}


def rows(df):
    return {(*r[:4], None if r[4] is None else round(r[4], 9)) for r in df.collect()}


def test_product_report_follows_arriving_files(spark, tmp_folder):
    parts = [made_up_reviews(n, n) for n in (30, 1, 50)]
    names = ["a.txt", "b{x}[1]*.txt", "c d.txt"]
    together, singly = f"{tmp_folder}/together", f"{tmp_folder}/singly"
    assert run(["stream", "product-report", _empty(singly), f"{tmp_folder}/s1"], spark).count() == 0
    for i, (name, part) in enumerate(zip(names, parts)):
        write(together, name, part, age=1_000_000_000 - i)
        write(singly, name, part)
        one = run(["stream", "product-report", singly, f"{tmp_folder}/s1"], spark)
        assert rows(one) == expected(sum(parts[: i + 1], []))
    # A run without new files changes nothing.
    assert rows(run(["stream", "product-report", singly, f"{tmp_folder}/s1"], spark)) == expected(sum(parts, []))
    assert rows(run(["stream", "product-report", together, f"{tmp_folder}/s2"], spark)) == expected(sum(parts, []))


def _empty(folder):
    os.makedirs(folder, exist_ok=True)
    return folder


def test_recommendations_carry_original_codes(spark, tmp_folder):
    blocks = made_up_reviews(120, 3)
    write(f"{tmp_folder}/dump", "a.txt", blocks)
    lists = run(["dump-recommendations", f"{tmp_folder}/dump", f"{tmp_folder}/out"], spark).collect()
    rated = {(lines[1].split(": ")[1], code) for code, score, lines in blocks
             if code is not None and score in ("1.0", "2.0", "4.0", "5.0")}
    users, products = {u for u, _ in rated}, {p for _, p in rated}
    got = {(r["user_code"], r["product_code"]) for r in lists}
    assert got == {(u, p) for u in users for p in products} - rated and len(got) == len(lists)
    assert spark.read.parquet(f"{tmp_folder}/out/etl/quarantine").count() == 120


def test_word_stream_resumes(spark, tmp_folder):
    for name, text in (("a.txt", "a b\nb"), ("b.txt", "b c")):
        os.makedirs(f"{tmp_folder}/in", exist_ok=True)
        with open(f"{tmp_folder}/in/{name}", "w", encoding="utf-8") as f:
            f.write(text)
        counts = run(["stream", "word-counts", f"{tmp_folder}/in", f"{tmp_folder}/state"], spark)
    assert {r["word"]: r["count"] for r in counts.collect()} == {"a": 1, "b": 3, "c": 1}
