"""Personal data: identifiers, and the words that give them away.

E-mail and network addresses, payment cards and phone numbers are found by
their form. Removing only them protects no one whose name stands beside them.
How strongly a word discloses an identifier is estimated from whole documents
of the corpus: how much likelier the identifier is in a document with the word
than in any document, in bits, against the bits that name the identifier itself.

Two kinds of evidence count. A word may meet the same identifier in several
places. One place proves nothing, since every word of a document meets it, so
estimates leave one place out; near copies of a document are one place. And an
identifier seen once can share its evidence: parts of an e-mail address, such as
``ann`` in ``ann.li@example.org``, are names if the documents with such
addresses hold them as words far more often than others do.

A word that reaches the threshold is removed wherever the identifier stands, and
a name wherever any identifier stands. A word that makes its identifier likelier
than not is removed from all documents.

Everything runs as DataFrame functions. Null texts count as empty and stay null
when texts are rewritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import spans
from reelhouse.llm.labelled import read_table
from reelhouse.session import checkpoint_root

EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
ADDRESS = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9]++(?:[\x20-][0-9]++)*+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
WORD = r"\p{L}[\p{L}\p{M}]*+"
KINDS = ["email", "ip", "card", "phone"]
# Characters on each side of an identifier that tell its places apart.
SURROUNDINGS = 60
# Words removed from all documents are looked up in every task up to this number, and joined by shuffling beyond it.
LOOKED_UP_WORDS = 1_000_000


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return total + F.when(place % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def identifiers(text: Column | str) -> Column:
    """Spans of all identifiers, by kind and then by place."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    small = lambda part: F.coalesce(part.try_cast("long") <= 255, F.lit(False))
    return F.concat(
        spans.matches(text, EMAIL, "email", lambda v: F.lit(True), text.contains("@")),
        spans.matches(text, ADDRESS, "ip", lambda v: F.forall(F.split(v, r"\."), small), text.rlike(r"[0-9]\.[0-9]")),
        spans.matches(
            text, CARD, "card",
            lambda v: F.when(F.length(_digits(v)).between(13, 19), _luhn(_digits(v))).otherwise(False),
            text.rlike(r"[0-9](?:[\x20-]?[0-9]){12}"),
        ),
        spans.matches(text, PHONE, "phone", lambda v: F.length(_digits(v)).between(9, 15), text.contains("+")),
    )


def _words(text: Column) -> Column:
    """Hashes of the different words of a text; those inside e-mail addresses don't count."""
    plain = F.when(text.contains("@"), F.regexp_replace(text, EMAIL, " ")).otherwise(text)
    words = F.array_distinct(F.split(F.lower(plain), r"[^\p{L}\p{M}]+"))
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def _places(text: Column, found: Column) -> Column:
    """Each identifier with hashes of the text on both sides of it, and the name parts of addresses."""
    start = lambda s: F.greatest(s["start"] - SURROUNDINGS, F.lit(0))
    names = lambda s: F.split(F.lower(F.substring_index(s["value"], "@", 1)), r"[^a-z]+")
    return F.transform(
        found,
        lambda s: F.struct(
            F.xxhash64(s["value"]).alias("entity"),
            F.xxhash64(F.substring(text, start(s) + 1, s["start"] - start(s))).alias("left"),
            F.xxhash64(F.substring(text, s["end"] + 1, F.lit(SURROUNDINGS))).alias("right"),
            F.when(s["kind"] == "email", F.transform(F.filter(names(s), lambda n: F.length(n) > 1), lambda n: F.xxhash64(n))).alias("names"),
        ),
    )


def disclosing_words(documents: DataFrame, found: DataFrame, threshold: float = 0.5) -> tuple[DataFrame, DataFrame]:
    """``(entity, word, likely)`` and ``(word, likely)``: words that disclose an identifier, and names from addresses.

    ``found`` has a row for each text with identifiers: ``copies``, ``places``
    and ``words``. ``likely`` is the share of a word's documents that hold what
    it discloses.
    """
    total = documents.count()
    held = documents.select(F.explode(_words(F.col("text"))).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("held"))
    signs = ["left", "right", "least", "most"]
    near = found.select(
        "text_hash", "copies", "words", F.array_min("words").alias("least"), F.array_max("words").alias("most"), F.inline("places")
    )
    # Near copies agree on one side of the identifier, or in the word with the smallest or the largest hash.
    places = F.least(*map(F.count_distinct, signs))

    entities = near.groupBy("entity").agg(places.alias("seen")).filter("seen > 1").select("entity")
    pairs = near.join(entities, "entity").select("text_hash", "copies", "entity", *signs, F.explode("words").alias("word"))
    in_text = near.select("text_hash", "copies", "entity").distinct().groupBy("entity").agg(F.sum("copies").alias("documents"))
    met = pairs.groupBy("entity", "word").agg(places.alias("seen")).filter("seen > 1")
    together = pairs.select("text_hash", "copies", "entity", "word").distinct().groupBy("entity", "word").agg(F.sum("copies").alias("together"))
    words = met.join(together, ["entity", "word"]).join(in_text, "entity").join(held, "word")
    words = words.withColumn("likely", F.col("together") / F.col("held") * (1 - 1 / F.col("seen")))

    parts = near.select("text_hash", "copies", "words", F.explode("names").alias("word")).distinct()
    beside = F.when(F.array_contains("words", F.col("word")), F.col("copies")).otherwise(0)
    names = parts.groupBy("word").agg(F.sum("copies").alias("documents"), F.sum(beside).alias("together")).filter("together > 0")
    names = names.join(held, "word").withColumn("likely", F.col("together") / F.col("held"))

    rarity = F.log(F.lit(float(total)) / F.col("documents"))
    disclosing = (rarity > 0) & (F.log("likely") + rarity >= threshold * rarity)
    return words.filter(disclosing).select("entity", "word", "likely"), names.filter(disclosing).select("word", "likely")


def _find(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Identifiers of every row, and ``(text_hash, terms)``: hashes of the words to remove from each text that has some."""
    checkpoint_root(documents.sparkSession)
    rows = documents.select("doc_id", "text", identifiers("text").alias("base"))
    some = F.size("base") > 0
    found = rows.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), "base",
        F.when(some, _places(F.col("text"), F.col("base"))).alias("places"), F.when(some, _words(F.col("text"))).alias("words"),
    ).checkpoint()
    texts = found.filter(some).groupBy("text_hash").agg(
        F.count(F.lit(1)).alias("copies"), F.first("places").alias("places"), F.first("words").alias("words")
    ).checkpoint()
    words, names = (df.checkpoint() for df in disclosing_words(documents, texts))
    own = texts.select("text_hash", "words", F.explode("places.entity").alias("entity")).join(words, "entity")
    beside = own.filter(F.array_contains("words", F.col("word"))).select("text_hash", "word")
    named = texts.select("text_hash", F.explode("words").alias("word")).join(names, "word", "left_semi")
    telling = words.select("word", "likely").unionByName(names).filter("likely > 0.5").select("word").distinct()
    if telling.count() <= LOOKED_UP_WORDS:
        telling = F.broadcast(telling)
    anywhere = documents.select(F.xxhash64("text").alias("text_hash"), F.explode(_words(F.col("text"))).alias("word")).join(telling, "word", "left_semi")
    every = beside.unionByName(named.select("text_hash", "word")).unionByName(anywhere.select("text_hash", "word"))
    return found, every.groupBy("text_hash").agg(F.collect_set("word").alias("terms"))


def _term_spans(text: Column, terms: Column, base: Column) -> Column:
    """Where the words of ``terms`` stand in a text, outside its identifiers."""
    chosen = lambda value: F.array_contains(terms, F.xxhash64(F.lower(value)))
    found = spans.matches(text, WORD, "term", chosen, terms.isNotNull())
    outside = F.filter(found, lambda t: ~F.exists(base, lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    return F.transform(outside, lambda t: t.withField("value", F.lower(t["value"])))


def _with_terms(documents: DataFrame, terms: DataFrame) -> tuple[DataFrame, str]:
    """The documents with their words to remove, in a column whose name they lack."""
    name = "terms" + "_" * max(map(len, documents.columns))
    keyed = terms.select(F.col("text_hash").alias(name + "key"), F.col("terms").alias(name))
    return documents.join(keyed, F.xxhash64(documents["text"]) == F.col(name + "key"), "left"), name


def find_private_spans(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` (identifiers) and ``terms`` (words that disclose them) for every row."""
    _, terms = _find(documents)
    rows, name = _with_terms(documents.select("doc_id", "text"), terms)
    found = rows.select("doc_id", "text", identifiers("text").alias("base"), name)
    return found.select("doc_id", "base", _term_spans(F.col("text"), F.col(name), F.col("base")).alias("terms"))


def sanitise(documents: DataFrame) -> DataFrame:
    """The documents with identifiers and disclosing words replaced by their kind; columns stay as they are."""
    _, terms = _find(documents)
    rows, name = _with_terms(documents, terms)
    base = lambda b: F.concat(b, F.coalesce(_term_spans(F.col("text"), F.col(name), b), F.array().cast(f"array<{spans.SPAN}>")))
    clean = spans.replace(F.col("text"), F.transform(F.array(identifiers("text")), base)[0])
    return rows.select(*[clean.alias(c) if c == "text" else F.col(f"`{c}`") for c in documents.columns])


def private_data_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much personal data each document holds, and where."""
    found = find_private_spans(read_table(spark, source_dir, "documents"))
    return found.select(
        "doc_id",
        *[spans.count(F.col("base"), kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(spans.write(F.col("base")), 256).alias("base_sha256"),
        spans.write(F.concat("base", "terms")).alias("spans"),
        F.size("terms").cast("long").alias("n_terms"),
    )
