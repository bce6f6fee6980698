"""Held-out accuracy of the learned scores, and chat examples and archives read back."""

import zlib
from base64 import b64decode

import pyarrow as pa
import pytest

from conftest import sf_dir
from reelhouse.llm.archives import audit_replicas, build_tree, differing_records, pack_records, page_records, read_index, record_index, write_archives
from reelhouse.llm.chat_examples import expand, read_turns, trained_text
from reelhouse.llm.labelled import read_table
from reelhouse.llm.line_quality import document_quality, learn_line_quality, quality_score
from reelhouse.llm.toxicity import LexiconAutomaton, ToxicityModel, document_toxicity, learn_toxicity, toxicity_score
from pyspark.sql import functions as F
from texts import COLUMNS, rows


@pytest.mark.parametrize(("job", "label", "least"), [(document_quality, "quality", 0.97), (document_toxicity, "toxic", 0.95)])
def test_held_out_accuracy(spark, job, label, least):
    path = sf_dir("sf0.1")
    scored = job(spark, path).filter("held_out").join(read_table(spark, path, "labels"), "doc_id").toPandas()
    assert (scored["predicted"] == scored[label]).mean() >= least
    assert scored["score"].between(0, 1).all()


@pytest.mark.parametrize("words", [["grobian", "lout"]])
def test_automaton_against_edit_distance(words):
    automaton = LexiconAutomaton(words)
    cases = {"grobian": 2, "grobians": 2, "grobain": 1, "grobin": 1, "gr0bian": 1, "grobbian": 1, "grobia": 1, "gobain": 0, "lou": 0, "louts": 2, "": 0}
    assert {w: automaton.match(w) for w in cases} == cases


def test_terms_are_found_beside_typographic_signs():
    texts = ["l\u2019grobian", "so\u2014grobian\u2026", "\u201cgrobian\u201d", "gr\u00f6bian"]
    found = ToxicityModel(["grobian"]).features(pa.array(texts))[:, :3] > 0
    assert found.tolist() == [[True, False, False], [True, False, False], [False, False, True], [False, True, False]]


def test_apostrophes_are_no_quotation_marks():
    plain = ["don\u2019t be a grobian, it\u2019s bad", "the boys\u2019 grobian and the girls\u2019 dog", "grobian"]
    quoted = ["he said \u201cyou grobian\u201d to me", "\u201egrobian\u201c", "\u00ab\u00a0grobian\u00a0\u00bb", '"grobian"', "so \u2018a grobian\u2019."]
    found = ToxicityModel(["grobian"]).features(pa.array(plain + quoted))[:, 2] > 0
    assert found.tolist() == [False] * len(plain) + [True] * len(quoted)


def test_scores_without_labels_and_on_odd_rows(spark):
    docs = spark.createDataFrame(rows(), COLUMNS)
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    toxic, quality = learn_toxicity(docs, none), learn_line_quality(docs, none)
    scores = docs.select(toxicity_score("text", toxic).alias("t"), quality_score("text", quality).alias("q")).collect()
    assert len(scores) == len(rows()) and all(r.t < 0.01 and r.q == 0.5 for r in scores)


def test_every_reply_is_trained_once(spark):
    # Made-up turns that imitate markers and escapes.
    turns = [
        (1, 0, "system", "be <|end|> kind"), (1, 1, "user", "\\<|turn|>"), (1, 2, "assistant", "a\\|b<|says|>"), (1, 3, "user", None),
        (1, 4, "assistant", "<"), (1, 5, "user", "bye\\"), (2, 0, "user", ""), (3, 0, "assistant", ""), (None, 0, None, "x"),
    ]
    examples = expand(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    got = examples.select("*", read_turns(F.col("formatted")).alias("turns"), trained_text(F.col("formatted"), F.col("loss_start"), F.col("loss_end")).alias("reply"))
    own = sorted((r for r in got.collect() if r.conv_id == 1), key=lambda r: r.example)
    assert [r.reply for r in own] == ["a\\|b<|says|>", "<", ""]
    assert [[tuple(t) for t in r.turns] for r in own] == [[(t[2], t[3] or "") for t in turns[:n]] for n in (3, 5, 6)]
    assert got.count() == 6


def test_audit_finds_exactly_the_damage(spark, tmp_path):
    pages = spark.range(3000).select(F.col("id").alias("page_id"), F.concat(F.lit("http://x/"), "id").alias("url"), F.repeat(F.lit("é<p>"), (F.col("id") % 90).cast("int")).alias("html"))
    records = pack_records(pages.repartition(5))
    index = record_index(records)
    assert audit_replicas(index, index).count() == 0
    # Made-up damage: two records changed, one lost, one more than there should be.
    spoilt = records.withColumn("record", F.when(F.col("page_id").isin(7, 2999), "spoilt").otherwise(F.col("record")))
    replica = record_index(spoilt.filter("page_id != 100"))
    found = {(r.page_id, r.problem) for r in audit_replicas(index.filter("page_id != 55"), replica).collect()}
    assert found == {(7, "changed"), (2999, "changed"), (100, "missing"), (55, "extra")}
    write_archives(records, str(tmp_path / "warc"))
    files = spark.read.format("binaryFile").load(str(tmp_path / "warc")).select(F.length("content").alias("n")).collect()
    assert sum(f.n for f in files) == records.agg(F.sum("length")).first()[0]
    empty = record_index(pack_records(pages.limit(0)))
    assert audit_replicas(empty, empty).count() == 0


def test_one_lost_record_changes_few_ranges(spark):
    """The descent ends at the lost record alone; ranges behind it keep their digests."""
    records = [(i, i % 2, 100 * i, 100, f"{i % 3000}") for i in range(8000)]  # some records are equal
    columns = "page_id long, archive long, offset long, length long, digest string"
    moved = [(i, a, o - 100 * (i > 4), n, d) for i, a, o, n, d in records if i != 4]
    primary, replica = spark.createDataFrame(records, columns), spark.createDataFrame(moved, columns)
    assert [df.count() for df in differing_records(primary, replica)] == [1, 0]
    trees = [{(r.archive, r.digest) for r in build_tree(index, 3)[1].collect()} for index in (primary, replica)]
    assert len(trees[0]) > 100 and len(trees[0] ^ trees[1]) <= 3


def test_compressed_pages_are_read_back(spark):
    html = [None, "", "é<p>\r\n\r\nend" * 50]
    pages = spark.createDataFrame([(i, "u", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    for row in page_records(pages, compress=True).collect():
        head, body = row.record.split("\r\n\r\n", 1)
        assert head.endswith(f"Content-Length: {len(body)}") and zlib.decompress(b64decode(body)).decode() == (html[row.page_id] or "")


def test_stored_archives_are_read_back_and_audited(spark, tmp_path):
    html = F.concat(F.repeat(F.lit("é<p>\r\n\r\n"), (F.col("id") % 90).cast("int")), F.lit("end"))
    pages = spark.range(3000).select(F.col("id").alias("page_id"), F.concat(F.lit("http://x/"), "id").alias("url"), html.alias("html"))
    records = pack_records(pages.repartition(3))
    write_archives(records, str(tmp_path / "primary"))
    # Made-up damage: one record changed, one lost and one longer, which moves those behind them.
    record = F.when(F.col("page_id") == 7, F.regexp_replace("record", "end$", "eNd")).when(F.col("page_id") == 8, F.concat("record", F.lit("\r\n\r\n")))
    write_archives(records.filter("page_id != 100").withColumn("record", F.coalesce(record, "record")), str(tmp_path / "replica"))
    block = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        primary, replica = (read_index(spark, str(tmp_path / name)) for name in ("primary", "replica"))
        place = ["page_id", "archive", "offset", "length"]
        assert sorted(primary.select(place).collect()) == sorted(records.select(place).collect())
        assert {(r.page_id, r.problem) for r in audit_replicas(primary, replica).collect()} == {(7, "changed"), (8, "changed"), (100, "missing")}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", block)
