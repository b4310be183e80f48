"""Allow or block urls by a list of hosts, paths and words, with a cascade of Bloom filters.

Each url has a few keys: its host and the domains above it, each with the folders of its
path, and the words of its host name. The first filter holds the listed keys. The second
holds those keys of the urls at hand that the first takes for listed although they are not,
the third those listed keys that the second holds by mistake, and so on until a filter makes
no mistake. Then membership is exact for every key of these urls, and no url meets the list
in a join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import shared_dir

#: Words of host names that tell of gambling, pornography, link farms and the like.
BLOCKED_WORDS = ["adult", "bet", "bets", "betting", "casino", "cialis", "escort", "gambling", "pill", "pills", "poker", "porn", "sex", "slots", "spam", "viagra", "warez", "xxx"]

#: Longer lists are joined with the keys, as their filters would not fit into each task.
LISTED_AT_MOST = 1_000_000
#: Hash functions of all filters but the first.
LATER_HASHES = 4

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: str | Column) -> tuple[Column, Column]:
    """The host, A-Z in lower case, and the path of a url; both are empty if it is null or has no ://."""
    host, path = (F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)([^?#]*)", i), F.lit("")) for i in (1, 2))
    return F.translate(host, _UPPER, _LOWER), path


def _entry(verdict: str, key: Column) -> Column:
    return F.concat(F.lit(f"{verdict} "), key)


class BloomFilter:
    """A set of strings in n_bits bits, kept in 64-bit words; it may hold others by mistake."""

    def __init__(self, entries: DataFrame, count: int, hashes: int, seed: int):
        self.n_bits, self.hashes, self.seed = max(64, math.ceil(count * hashes / math.log(2))), hashes, seed
        places = entries.select(F.explode(F.array(*self._places(F.col("entry")))).alias("place"))
        bit = F.expr("shiftleft(1L, cast(place % 64 as int))")
        words = dict(places.groupBy(F.expr("place div 64")).agg(F.bit_or(bit)).collect())
        text = ",".join(str(words.get(i, 0)) for i in range(-(-self.n_bits // 64)))
        # a constant, which Spark parses once for each plan
        self.words = F.split(F.lit(text), ",").cast("array<bigint>")

    def _places(self, entry: Column) -> list[Column]:
        first, step = (F.pmod(F.xxhash64(F.lit(2 * self.seed + i), entry), F.lit(self.n_bits)) for i in (0, 1))
        return [(first + step * i) % self.n_bits for i in range(self.hashes)]

    def holds(self, entry: Column) -> Column:
        held = F.lit(True)
        for place in self._places(entry):
            word = F.get(self.words, F.floor(place / 64).cast("int"))
            held = held & (F.getbit(word, (place % 64).cast("int")) == 1)
        return held


def cascade(listed: DataFrame, n_listed: int, universe: DataFrame, n_universe: int) -> list[BloomFilter]:
    """Filters that together tell exactly which entries of the universe are listed.

    listed, universe: entry, a string. The universe may hold entries more than once and is
    read once; n_universe is its rough size, which sets how often the first filter errs."""
    hashes = max(LATER_HASHES, math.ceil(math.log2(max(n_universe, 1) / n_listed + 1)))
    filters = [BloomFilter(listed, n_listed, hashes, 0)]
    inside = listed
    outside = universe.filter(filters[0].holds(F.col("entry"))).join(F.broadcast(listed), "entry", "left_anti").distinct().checkpoint()
    while count := outside.count():
        filters.append(BloomFilter(outside, count, LATER_HASHES, len(filters)))
        mistaken = inside.filter(filters[-1].holds(F.col("entry"))).checkpoint()
        inside, outside = outside, mistaken
    return filters


def listed_in(filters: list[BloomFilter], entry: Column) -> Column:
    """Whether a cascade lists an entry of its universe."""
    answer = filters[-1].holds(entry)
    for each in reversed(filters[:-1]):
        answer = each.holds(entry) & ~answer
    return answer


def judge_urls(pages: DataFrame, listed: DataFrame, listed_at_most: int = LISTED_AT_MOST) -> DataFrame:
    """Each url's host, path, the rule that fits it, and the verdict allow or block.

    pages: page_id of any type, url; other columns are ignored and every row is judged.
    listed: key and verdict (allow or block). A key with a slash is a rule, a host and a path
    that starts and ends with a slash, like example.com/en/. It fits the host and its
    subdomains where the path starts with the rule's; the longest wins, and allow wins if one
    is listed both ways. A key without a slash is a word, a run of a-z and 0-9 in the host
    name. A url that fits no rule is blocked if a word is listed with block, and allowed
    otherwise, as are null and malformed ones, whose host and path are empty. Null keys and
    verdicts are ignored."""
    shared_dir(pages.sparkSession)
    listed = listed.filter("key is not null and verdict in ('allow', 'block')").select("key", _entry_of_row().alias("entry")).distinct().checkpoint()
    rule = F.col("key").contains("/")
    slashes = F.length("key") - F.length(F.replace("key", F.lit("/")))
    labels = F.size(F.split(F.substring_index("key", "/", 1), r"\."))
    count, deepest, longest = listed.agg(F.count("*"), F.max(F.when(rule, slashes)), F.max(F.when(rule, labels))).first()

    host, path = host_and_path("url")
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    # no rule is longer than the longest, so longer keys need no test
    domains = [F.when(F.size(F.split("host", r"\.")) >= n, F.substring_index("host", ".", -n)) for n in range(1, (longest or 0) + 1)]
    folders = [F.when(F.size(F.split("path", "/")) > n, F.concat(F.substring_index("path", "/", n), F.lit("/"))) for n in range(1, (deepest or 0) + 1)]
    rules = F.array_compact(F.array(*[F.concat(d, f) for d in domains for f in folders])) if domains else F.array().cast("array<string>")
    words = F.array_distinct(F.split("host", "[^a-z0-9]+"))
    keyed = pages.select("*", rules.alias("rules"), words.alias("words"))
    entries = F.concat(F.transform("rules", lambda k: _entry("allow", k)), F.transform("rules", lambda k: _entry("block", k)), F.transform("words", lambda k: _entry("block", k)))

    if count == 0:
        is_listed = lambda entry: F.lit(False)
    elif count <= listed_at_most:
        filters = cascade(listed.select("entry"), count, keyed.select(F.explode(entries).alias("entry")), pages.count() * 10)
        is_listed = lambda entry: listed_in(filters, entry)
    else:
        keyed = _with_hits(keyed, entries, listed.select("entry"))
        is_listed = lambda entry: F.array_contains("hits", entry)

    fitting = F.filter("rules", lambda k: is_listed(_entry("allow", k)) | is_listed(_entry("block", k)))
    longer = lambda a, b: F.when(F.length(b) > F.length(a), b).otherwise(F.coalesce(a, b))
    found = keyed.withColumn("rule", F.aggregate(fitting, F.lit(None).cast("string"), longer))
    by_word = F.exists("words", lambda k: is_listed(_entry("block", k)))
    blocked = F.when(F.col("rule").isNull(), by_word).otherwise(~is_listed(_entry("allow", F.col("rule"))))
    return found.select("page_id", "host", "path", "rule", F.when(blocked, "block").otherwise("allow").alias("verdict"))


def _entry_of_row() -> Column:
    return F.concat_ws(" ", "verdict", "key")


def _with_hits(keyed: DataFrame, entries: Column, listed: DataFrame) -> DataFrame:
    """Add the listed entries of each row by a join, for lists too long for filters in every task."""
    keyed = keyed.withColumn("row", F.struct(F.monotonically_increasing_id(), F.xxhash64("host", "path"))).checkpoint()
    hits = keyed.select("row", F.explode(entries).alias("entry")).join(listed, "entry").groupBy("row").agg(F.collect_set("entry").alias("hits"))
    return keyed.join(hits, "row", "left").withColumn("hits", F.coalesce("hits", F.array().cast("array<string>")))
