"""Secrets in documents: credentials by pattern, and strings that look random.

Patterns find assignments, access keys and long hexadecimal strings. Any other
long token is tested for randomness. Its encoding is inferred from its letters,
and three tests compare it with even draws from that alphabet: chi-squared
uniformity, runs above and below the alphabet's middle, and serial correlation.
A token that none of them rejects is a secret unless ordinary text of its length
could look the same: as even and, in encodings of one case, with letters and digits
as mixed. That chance is computed for each token, and within each encoding and
length class the false discoveries are held under a set share.

Everything is made of column expressions. Offsets count code points.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbscope.llm.benchmark_leaks import bind
from curbscope.llm.stages import Stages

KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"
PATTERNS = {"_assign": ASSIGN, "_access": ACCESS, "_hex": HEX, "_tokens": TOKEN}

#: Encodings from the narrowest: the letters in order, and the chance that two letters of
#: ordinary text written in them are equal (a tenth for digits, 0.066 for words).
ENCODINGS = (
    ("0123456789abcdef", 0.1),
    ("0123456789ABCDEF", 0.1),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 0.066),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_", 0.066),
)
#: Ordinary tokens of one case are words and numbers in a row. The chance that such a token
#: goes on with another change between letters and digits; random ones change all the time.
CHANGE = 0.2
CHANGES = "[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])"
LEAST_P = 0.001
FALSE_SHARE = 0.01
BINS = 400


#: Arrays are summed up in blocks of this size: adding one value copies only its block.
BLOCK = 256


def _running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """For each of the values, numbers from 0 on, what ``join`` makes of all before it, 0 for the first."""

    def run(items: Column, value: Callable[[Column], Column]) -> Column:
        begin = F.struct(F.lit(0).alias("all"), F.array().cast("array<int>").alias("before"))
        step = lambda done, x: F.struct(join(done["all"], value(x)).alias("all"), F.concat(done["before"], F.array(done["all"])).alias("before"))
        return F.aggregate(items, begin, step)

    def blocks(v: Column) -> Column:
        starts = F.when(F.size(v) > 0, F.sequence(F.lit(1), F.size(v), F.lit(BLOCK))).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: run(F.slice(v, i, F.lit(BLOCK)), lambda x: x))

    def whole(b: Column) -> Column:
        return F.flatten(F.zip_with(b, run(b, lambda x: x["all"])["before"], lambda x, before: F.transform(x["before"], lambda y: join(before, y))))

    return bind(bind(values, blocks), whole)


def _spans(text: Column, pattern: str, whole: Column, inner: Column, least: int = 0) -> Column:
    """The matches of a pattern as (start, end, found), given all of them and the
    part of each that must have ``least`` characters. Where a match starts follows
    from the lengths of what lies between them."""
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(whole))
    rows = F.zip_with(gaps, F.arrays_zip(whole.alias("whole"), inner.alias("found")), lambda gap, x: F.struct(
        F.length(gap).alias("gap"), F.length(x["whole"]).alias("length"), x["found"].alias("found")
    ))

    def placed(rows: Column) -> Column:
        before = _running(F.transform(rows, lambda x: x["gap"] + x["length"]), lambda a, b: a + b)
        return F.zip_with(rows, before, lambda x, at: F.struct(
            (at + x["gap"]).alias("start"), (at + x["gap"] + x["length"]).alias("end"), x["found"].alias("found")
        ))

    spans = F.filter(bind(rows, placed), lambda x: F.length(x["found"]) >= least)
    return F.when(F.size(whole) > 0, spans).otherwise(F.array().cast("array<struct<start:int,end:int,found:string>>"))


def _apart(tokens: Column, base: Column) -> Column:
    """The tokens that touch no base span. In order of their starts, a token is compared with
    the furthest end of the base spans before it and with the next start after it."""
    one = lambda x, end, found: F.struct(x["start"].alias("start"), x["end"].alias("end"), end.alias("base"), found.alias("found"))
    rows = F.array_sort(F.concat(
        F.transform(tokens, lambda x: one(x, F.lit(0), x["found"])), F.transform(base, lambda x: one(x, x["end"], F.lit(None).cast("string")))
    ))
    last = 2**31 - 1

    def free(rows: Column) -> Column:
        ends = _running(F.transform(rows, lambda x: x["base"]), F.greatest)
        back = F.transform(F.reverse(rows), lambda x: F.when(x["base"] > 0, last - x["start"]).otherwise(0))
        marked = F.zip_with(F.zip_with(rows, ends, lambda x, end: F.struct(x.alias("x"), end.alias("end"))), F.reverse(_running(back, F.greatest)),
                            lambda y, left: F.struct(y["x"].alias("x"), ((y["end"] <= y["x"]["start"]) & (last - left >= y["x"]["end"])).alias("free")))
        kept = F.filter(marked, lambda y: y["free"] & (y["x"]["base"] == 0))
        return F.transform(kept, lambda y: F.struct(y["x"]["start"].alias("start"), y["x"]["end"].alias("end"), y["x"]["found"].alias("found")))

    return bind(rows, free)


def _below(z: Column) -> Column:
    """The standard normal distribution function, within 0.0002."""
    z = F.greatest(F.least(z, F.lit(12.0)), F.lit(-12.0))
    return 1 / (1 + F.exp(-1.5976 * z - 0.07056 * z * z * z))


def randomness(token: Column) -> Column:
    """(random, p, encoding) of a token: whether the three tests leave it random, the
    chance that an ordinary token of its length fits the encoding as evenly, and the
    encoding's place in ENCODINGS."""
    written = F.lit(None)
    for place, (alphabet, coincidence) in reversed([*enumerate(ENCODINGS)]):
        fits = F.translate(token, alphabet, "") == ""
        one_case = place < len(ENCODINGS) - 1
        mixed = F.pow(F.lit(CHANGE), F.regexp_count(token, F.lit(CHANGES))) if one_case else F.lit(1.0)
        encoding = (F.lit(alphabet).alias("letters"), F.lit(coincidence).alias("equal"), mixed.alias("mixed"), F.lit(place).alias("encoding"))
        written = F.when(fits, F.struct(*encoding)).otherwise(written)

    def battery(x: Column) -> Column:
        """Of (places, squares, k, equal): each letter's place in the alphabet, and the sum of squared letter counts."""
        n, k, half = F.size(x["places"]).cast("double"), x["k"].cast("double"), F.floor(x["k"] / 2)
        chi = x["squares"] * k / n - n
        z_chi = (chi - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
        pairs = F.zip_with(
            F.slice(x["places"], F.lit(1), F.size(x["places"]) - 1),
            F.slice(x["places"], F.lit(2), F.size(x["places"]) - 1),
            lambda a, b: F.struct(a.alias("a"), b.alias("b")),
        )
        ups = F.size(F.filter(x["places"], lambda i: i >= half)).cast("double")
        turns = F.size(F.filter(pairs, lambda y: (y["a"] >= half) != (y["b"] >= half))).cast("double")
        crossed = 2 * ups * (n - ups)  # n times the expected number of turns
        spread = F.sqrt(F.greatest(crossed * (crossed - n) / (n * n * (n - 1)), F.lit(0.01)))
        z_runs = F.when(crossed > 0, (turns - crossed / n) / spread).otherwise(12.0)
        middle = (k - 1) / 2
        products = F.aggregate(pairs, F.lit(0.0), lambda t, y: t + (y["a"] - middle) * (y["b"] - middle))
        z_serial = products / ((k * k - 1) / 12 * F.sqrt(n - 1))
        excess = k * x["equal"] - 1  # by which ordinary text raises chi for each letter
        z_text = (chi - (k - 1) - n * excess) / F.sqrt(2 * (k - 1) + 4 * n * excess)
        worst = F.greatest(z_chi, F.abs(z_runs), F.abs(z_serial))
        both = _below(z_text) * x["mixed"]
        # the chance that two independent chances have so small a product
        p = F.when(x["mixed"] < 1, both * (1 - F.log(both))).otherwise(both)
        return F.struct((_below(-worst) >= LEAST_P).alias("random"), p.alias("p"), x["encoding"].alias("encoding"))

    letters = F.split(token, "")
    squares = F.aggregate(
        F.array_distinct(letters), F.lit(0.0), lambda t, c: t + F.pow(F.length(token) - F.length(F.replace(token, c, F.lit(""))), F.lit(2))
    )
    measured = bind(
        written,
        lambda w: F.struct(
            F.transform(letters, lambda c: F.instr(w["letters"], c) - 1).alias("places"),
            squares.alias("squares"), F.length(w["letters"]).alias("k"), w["equal"].alias("equal"),
            w["mixed"].alias("mixed"), w["encoding"].alias("encoding"),
        ),
    )
    return bind(measured, battery)


def _text(spans: Column) -> Column:
    one = lambda x: F.concat_ws(":", F.element_at(F.array(*map(F.lit, KINDS)), x["kind"]), x["start"], x["end"])
    return F.concat_ws(",", F.transform(spans, one))


def find_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` (text, any others) with secrets: array of (start, end, kind)
    in order, kind being a place in KINDS. A null text has none. Patterns come
    first: a random token that touches one of their spans isn't listed again.
    A column that is called secrets already gives way."""
    others = [F.col("row")[c].alias(c) for c in documents.columns if c != "secrets"]
    return _with_secrets(documents).select(*others, "secrets")


def _with_secrets(documents: DataFrame) -> DataFrame:
    """(row, secrets): each document as it came, in one column whose names can't clash."""
    stages = Stages(documents.sparkSession, "secrets")
    documents = documents.select(F.struct("*").alias("row"))
    text = F.coalesce("row.text", F.lit(""))
    found = {name: F.regexp_extract_all(text, F.lit(p), F.lit(0)).alias(name) for name, p in PATTERNS.items()}
    value = F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(2)).alias("_value")
    rows = documents.select("*", *found.values(), value)
    spans = lambda name: _spans(text, PATTERNS[name], F.col(name), F.col("_value" if name == "_assign" else name), 8 * (name == "_assign"))
    rows = rows.select(*documents.columns, *(spans(name).alias(name) for name in PATTERNS))
    kind = lambda name, k: F.transform(name, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), F.lit(k).alias("kind")))
    order = lambda a, b: F.when((a["start"] < b["start"]) | (a["start"] == b["start"]) & (a["kind"] < b["kind"]), -1).otherwise(1)
    base = F.concat(kind("_assign", 1), kind("_access", 2), kind("_hex", 3))
    rows = rows.select(*documents.columns, base.alias("_base"), "_tokens")
    free = F.when(F.size("_base") > 0, _apart(F.col("_tokens"), F.col("_base"))).otherwise(F.col("_tokens"))
    tested = F.transform(free, lambda x: F.struct(x["start"], x["end"], randomness(x["found"]).alias("test")))
    length_class = lambda x: F.floor(2 * F.log2(x["end"] - x["start"])).cast("int")
    place = lambda x: F.least(F.floor(-10 * F.log10(x["test"]["p"])), F.lit(BINS)).cast("int")
    tested = F.transform(
        tested,
        lambda x: F.struct(
            x["start"].alias("start"), x["end"].alias("end"), length_class(x).alias("length"),
            x["test"]["encoding"].alias("encoding"), place(x).alias("bin"), x["test"]["random"].alias("random"),
        ),
    )
    rows = stages.keep(rows.select(*documents.columns, "_base", tested.alias("_tested")), "spans")

    # For each encoding and length class, the highest chance at which false discoveries stay a small share: a table of
    # bins, not tokens. Any token of the length could have fitted the encoding by chance, so all of them count.
    counts = rows.select(F.explode("_tested").alias("x")).groupBy("x.length", "x.encoding", "x.bin").agg(
        F.count("*").alias("tokens"), F.count_if("x.random").alias("found")
    )
    counts = counts.groupBy("length").agg(F.collect_list(F.struct("encoding", "bin", "found")).alias("bins"), F.sum("tokens").alias("all"))
    kept = lambda b: F.aggregate(
        F.filter("bins", lambda x: (x["encoding"] == b["encoding"]) & (x["bin"] >= b["bin"])), F.lit(0).cast("long"), lambda t, x: t + x["found"]
    )
    fine = F.filter("bins", lambda b: F.col("all") * F.pow(F.lit(10.0), -b["bin"] / 10) <= FALSE_SHARE * kept(b))
    limits = counts.select("length", F.explode(fine).alias("b")).groupBy("length", "b.encoding").agg(F.min("b.bin").alias("bin"))
    limits = limits.agg(F.map_from_entries(F.collect_list(F.struct(F.struct("length", "encoding"), "bin"))).alias("_limits"))

    limit = lambda x: F.element_at("_limits", F.struct(x["length"].alias("length"), x["encoding"].alias("encoding")))
    found = F.filter("_tested", lambda x: x["random"] & (x["bin"] >= F.coalesce(limit(x), F.lit(BINS + 1))))
    found = F.transform(found, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), F.lit(4).alias("kind")))
    secrets = F.array_sort(F.concat("_base", found), order)
    return rows.crossJoin(F.broadcast(limits)).select(*documents.columns, secrets.alias("secrets"))


def redact_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by [SECRET], and
    n_chars, if there is one, counted anew. Other columns stay as they are."""
    text = F.col("row.text")
    done = _running(F.transform("secrets", lambda x: x["end"]), F.greatest)
    spans = F.zip_with("secrets", done, lambda x, at: F.struct(x["start"].alias("start"), x["end"].alias("end"), at.alias("at")))

    def clean(rows: Column) -> Column:
        """The text without its secrets, given each with the place up to which the text is done before
        it. A block of secrets reads its own part of the text, not all of it for each secret."""
        piece = lambda part, start, x: F.when(
            x["start"] >= x["at"], F.concat(part.substr(x["at"] - start + 1, x["start"] - x["at"]), F.lit("[SECRET]"))
        ).otherwise("")

        def block(some: Column) -> Column:
            start, end = F.get(some, F.lit(0))["at"], F.array_max(F.transform(some, lambda x: x["end"]))
            return bind(text.substr(start + 1, end - start), lambda part: F.array_join(F.transform(some, lambda x: piece(part, start, x)), ""))

        blocks = F.transform(F.sequence(F.lit(1), F.size(rows), F.lit(BLOCK)), lambda i: bind(F.slice(rows, i, F.lit(BLOCK)), block))
        rest = text.substr(F.array_max(F.transform(rows, lambda x: x["end"])) + 1, F.length(text))
        return F.array_join(F.concat(blocks, F.array(rest)), "")

    found = F.size("secrets") > 0
    redacted = F.when(found, bind(spans, clean)).otherwise(text)
    out = _with_secrets(documents).select("row", found.alias("found"), redacted.alias("text"))
    new = {"text": F.col("text"), "n_chars": F.when(F.col("found"), F.length("text")).otherwise(F.col("row")["n_chars"]) if "n_chars" in documents.columns else None}
    return out.select(*((new[c] if c in new else F.col("row")[c]).alias(c) for c in documents.columns))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The secrets of every document: counts and a digest of those found by
    pattern, and all spans as kind:start:end."""
    found = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")).select("doc_id", "secrets")
    count = lambda k: F.size(F.filter("secrets", lambda x: x["kind"] == k)).cast("long").alias(f"n_{KINDS[k - 1]}")
    base = F.filter("secrets", lambda x: x["kind"] < 4)
    return found.select(
        "doc_id", count(1), count(2), count(3), F.sha2(_text(base).cast("binary"), 256).alias("base_sha256"), _text(F.col("secrets")).alias("spans")
    )
