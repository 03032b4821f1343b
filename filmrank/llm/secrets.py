"""Credentials in texts, told apart by who holds them across the corpus.

Patterns find candidates; how many repositories and owners hold the same value
says what it is.  A value that many have is an example from documentation or a
test key; one that few have is probably live.  Values of probably live
credentials are then found wherever they stand, also without a tell-tale name
before them.

Everything is DataFrame expressions.  Texts are scanned where they lie; only
hashes of candidates are shuffled, summed per value before and after.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmrank.session import materialize

#: Kind, pattern, group that holds the value, and its least length, in order of report.
#: A credential named before it; an access key id; a long hexadecimal string.
PATTERNS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: Strings that may be a credential known from elsewhere: long, with letters and digits.
#: "." and "=" may be part of a value or stand before it, so strings are taken without them, joined by ".", and joined by both.
BARE = ("value", (
    r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{12,}",
    r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_.-]*+[0-9])(?=[0-9+/_.-]*+[A-Za-z])[A-Za-z0-9+/_-]++(?:\.++[A-Za-z0-9+/_-]++)++",
    r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9+/_.-]++=)(?=[A-Za-z+/_.=-]*+[0-9])(?=[0-9+/_.=-]*+[A-Za-z])[A-Za-z0-9+/_-]++(?:[.=]++[A-Za-z0-9+/_-]++)++",
), 0, 12)
#: A value that more owners than this have is an example.
FEW_OWNERS = 3

SPAN = "struct<start:int,kind:int,end:int,size:int,value:bigint>"


def matches(text: Column, kind: int, pattern: str, group: int, least: int) -> Column:
    """Places of a pattern's matches, in code points.

    The text between matches comes from a split by the same pattern, so lengths
    added up give the places.  Values that differ only in "." and "=" at their
    ends, as by padding or the end of a sentence, have one hash.
    """
    parts = F.arrays_zip(F.split(text, pattern).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("all"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))

    def step(done, part):
        start = done["at"] + F.length(part["gap"])
        end = start + F.length(part["all"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), F.length(part["value"]).alias("size"),
                        F.xxhash64(F.btrim(part["value"], F.lit(".="))).alias("value"))
        fits = F.length(part["value"]) >= least
        return F.struct(F.coalesce(end, done["at"]).alias("at"), F.when(fits, F.concat(done["found"], F.array(span))).otherwise(done["found"]).alias("found"))

    none = F.array().cast(f"array<{SPAN}>")
    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("found")), step, lambda done: done["found"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repo_col: str = "source", owner_col: str = "source",
                 few_owners: int = FEW_OWNERS) -> DataFrame:
    """Credentials of each document that has any.

    Returns secret_doc (the id), secret_text (a hash of the text) and secrets,
    an array of (start, kind, end, size, value, live) in order of place and kind:
    ``kind`` counts PATTERNS and then BARE, ``size`` is the length of the value
    at the span's end, ``value`` its hash, and ``live`` tells that at most
    ``few_owners`` owners, in as many repositories, have it.  Spans of one kind
    don't overlap, except a bare value and a known part of it; a bare value inside another span isn't reported.  Null texts
    have no secrets.  A null owner counts as one owner.  Rows with equal id and
    text share a row of the result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    known = F.concat(*[matches(text, k, *rule[1:]) for k, rule in enumerate(PATTERNS)])
    bare = F.concat(*[matches(text, len(PATTERNS), pattern, *BARE[2:]) for pattern in BARE[1]])
    found = (docs.select(F.col(id_col).alias("secret_doc"), F.xxhash64(text).alias("secret_text"), F.coalesce(repo_col, F.lit("")).alias("repo"),
                         F.coalesce(owner_col, F.lit("")).alias("owner"), known.alias("known"), bare.alias("bare"))
             .where("size(known) + size(bare) > 0"))
    found = materialize(found)
    held = found.select("repo", "owner", F.explode(F.concat("known", "bare")).alias("span")).select("repo", "owner", "span.value", (F.col("span.kind") < len(PATTERNS)).alias("named"))
    holders = (held.groupBy("value", "owner", "repo").agg(F.max("named").alias("named"))
               .groupBy("value", "owner").agg(F.max("named").alias("named"), F.count("*").alias("repos"))
               .groupBy("value").agg(F.max("named").alias("named"), F.sum("repos").alias("repos"), F.count("*").alias("owners"))
               .where("named").select("value", ((F.col("owners") <= few_owners) & (F.col("repos") <= few_owners)).alias("live")))
    inside = F.exists("known", lambda x: (x["start"] < F.col("span.end")) & (F.col("span.start") < x["end"]))
    spans = (found.select("secret_doc", "secret_text", "known", F.explode(F.concat("known", "bare")).alias("span"))
             .where((F.col("span.kind") < len(PATTERNS)) | ~inside)
             .select("secret_doc", "secret_text", "span.*").join(holders, "value")
             .where((F.col("kind") < len(PATTERNS)) | F.col("live")))
    return (spans.groupBy("secret_doc", "secret_text")
            .agg(F.sort_array(F.collect_set(F.struct("start", "kind", "end", "size", "value", "live"))).alias("secrets")))


def with_secrets(docs: DataFrame, secrets: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the secrets that :func:`find_secrets` found, an empty array where there are none."""
    same = docs[id_col].eqNullSafe(secrets.secret_doc) & (F.xxhash64(F.coalesce(docs[text_col], F.lit(""))) == secrets.secret_text)
    none = F.array().cast(secrets.schema["secrets"].dataType)
    return docs.join(secrets, same, "left").withColumn("secrets", F.coalesce("secrets", none)).drop("secret_doc", "secret_text")


def mask_live(text: Column, secrets: Column, mask: str = "[secret]") -> Column:
    """The text with each probably live credential's value replaced by ``mask``."""
    def step(done, span):
        start = F.greatest(span["end"] - span["size"], done["at"])
        gap = F.substring(text, done["at"] + 1, start - done["at"])
        new = F.struct(span["end"].alias("at"), F.concat(done["text"], gap, F.lit(mask)).alias("text"))
        return F.when(span["end"] > done["at"], new).otherwise(done)

    live = F.filter(secrets, lambda x: x["live"])
    rest = lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(live) > 0, F.aggregate(live, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step, rest)).otherwise(text)
