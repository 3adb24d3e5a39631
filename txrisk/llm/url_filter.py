"""URL allowlist/blocklist filtering with a Bloom filter cascade (Larisch et al., 2017), using only Spark built-ins."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.llm.corpus import lower_ascii
from txrisk.operators.frames import bind_once
from txrisk.operators.skew import lookup
from txrisk.session import checkpoint

MAX_CASCADE_BYTES = 16 * 2**20

# Size of the bitmaps returned by Spark's bitmap_construct_agg.
_BLOCK_BITS = 32_768
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"


class CascadeTooLarge(ValueError):
    """Raised when the cascade would be too large to embed in the query plan."""


@dataclass(frozen=True)
class _Level:
    """A single Bloom filter. Hashes are salted with ``depth`` so that false positives do not repeat across levels."""

    depth: int
    n_bits: int
    n_hashes: int
    bitmap: bytes = b""

    def _positions(self, key: Column) -> Column:
        seeds = F.sequence(F.lit(1), F.lit(self.n_hashes))
        return F.transform(
            seeds,
            lambda seed: F.pmod(
                F.xxhash64(F.lit(self.depth), seed, key), F.lit(self.n_bits)
            ),
        )

    def filled(self, keys: DataFrame) -> "_Level":
        bits = keys.select(F.explode(self._positions(F.col("key"))).alias("bit"))
        blocks = bits.groupBy(F.expr(f"bit div {_BLOCK_BITS}")).agg(
            F.bitmap_construct_agg(F.col("bit") % _BLOCK_BITS)
        )
        block_bitmaps = dict(blocks.collect())
        empty_block = bytes(_BLOCK_BITS // 8)
        bitmap = b"".join(
            block_bitmaps.get(block, empty_block)
            for block in range(-(-self.n_bits // _BLOCK_BITS))
        )
        return _Level(
            self.depth, self.n_bits, self.n_hashes, bitmap[: -(-self.n_bits // 8)]
        )

    def may_contain(self, key: Column) -> Column:
        def is_set(bit: Column) -> Column:
            byte = F.substring(
                F.lit(self.bitmap), F.shiftright(bit, 3).cast("int") + 1, 1
            )
            return (
                F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int"))
                == 1
            )

        return F.forall(self._positions(key), is_set)


@dataclass(frozen=True)
class Cascade:
    """A Bloom filter cascade that tests set membership exactly for any key in the universe it was built for.

    The first level encodes the members, the second the non-members that pass the first, the
    third the members that pass the second, and so on until a level has no false positives.
    """

    levels: tuple[_Level, ...]

    @classmethod
    def build(
        cls,
        members: DataFrame,
        universe: DataFrame,
        bits_per_key: int = 24,
        max_bytes: int = MAX_CASCADE_BYTES,
    ) -> "Cascade":
        """Build a cascade from two DataFrames with a non-null ``key`` column.

        ``universe`` is scanned once, and only the keys that pass the first level are shuffled. The cascade
        is embedded in the query plan, so :class:`CascadeTooLarge` is raised if it would exceed ``max_bytes``.
        """
        members = checkpoint(members.select("key").distinct())
        levels = []
        included = members
        excluded = universe.select("key")
        while n_keys := included.count():
            level = _Level(
                len(levels), n_keys * bits_per_key, max(1, round(0.69 * bits_per_key))
            )
            if sum(lvl.n_bits for lvl in (*levels, level)) > 8 * max_bytes:
                raise CascadeTooLarge(
                    f"The cascade needs more than max_bytes, which is {max_bytes}."
                )
            levels.append(level.filled(included))
            false_positives = excluded.filter(levels[-1].may_contain(F.col("key")))
            if len(levels) == 1:
                false_positives = false_positives.distinct().join(
                    members, "key", "anti"
                )
            included, excluded = checkpoint(false_positives), included
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Return whether ``key`` is a member.

        The first level to reject the key determines the result: a level of non-members rejects only members.
        """
        is_member = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(self.levels):
            is_member = F.when(level.may_contain(key), is_member).otherwise(
                level.depth % 2 == 1
            )
        return is_member


def split_url(url: Column) -> dict[str, Column]:
    """Extract the lowercased ``host`` and the ``path``. Both are empty if the URL is null or has no ``://``."""
    url = F.coalesce(url, F.lit(""))
    return {
        "host": lower_ascii(F.regexp_extract(url, _URL_PATTERN, 1)),
        "path": F.regexp_extract(url, _URL_PATTERN, 2),
    }


def _candidate_rule_keys(max_labels: int, path_lengths: list[int]) -> Column:
    """Return the rule keys that could match a row: each domain suffix of ``host`` with each prefix of ``path``."""
    label_counts = F.sequence(F.lit(1), F.lit(max_labels))
    domains = F.transform(
        label_counts,
        lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n),
    )
    domains = F.array_distinct(domains)
    prefixes = F.array_distinct(
        F.transform(F.lit(path_lengths), lambda n: F.left("path", n))
    )
    return bind_once(
        prefixes,
        lambda paths: F.flatten(
            F.transform(
                domains,
                lambda domain: F.transform(paths, lambda p: F.concat(domain, p)),
            )
        ),
    )


def _apply_rules_by_join(
    parsed_pages: DataFrame, rules: DataFrame, candidate_keys: Column, default: str
) -> DataFrame:
    """Compute the same verdicts with joins, which handles any number of rules at the cost of shuffling the pages."""
    url_cols = ["host", "path"]
    verdicts = rules.groupBy("key").agg(F.max("verdict").alias("verdict"))
    candidates = checkpoint(parsed_pages.select(*url_cols).distinct()).withColumn(
        "key", F.explode(candidate_keys)
    )
    longest_match = F.max(
        F.struct(F.length("key"), F.col("key").alias("rule"), "verdict")
    ).alias("longest")
    matches = (
        lookup(candidates, verdicts, ["key"], url_cols, "inner")
        .groupBy(*url_cols)
        .agg(longest_match)
    )
    url_verdicts = matches.select(*url_cols, "longest.rule", "longest.verdict")
    joined = lookup(
        parsed_pages.drop("rule", "verdict"), url_verdicts, url_cols, [F.struct("*")]
    )
    return joined.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def filter_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", **cascade_options: int
) -> DataFrame:
    """Add ``host``, ``path``, the matched ``rule`` and the ``verdict`` to a DataFrame with a ``url`` column.

    ``rules`` has a ``verdict`` (allow or block), a ``host`` and a ``path`` that is empty or starts
    with a slash. A rule matches URLs on its host or any subdomain whose path starts with the rule's path.
    The longest match wins, with ties going to the lexicographically last rule, and block takes precedence
    if a rule has both verdicts. If no rule matches, ``rule`` is null and the verdict is ``default``.

    Matching is a projection, with no join or shuffle. ``pages`` is scanned once beforehand to compute the
    key universe and must not change between scans. ``cascade_options`` is passed to :meth:`Cascade.build`.
    Rule sets too large for a cascade, by default above about five million rules, fall back to a join.

    Rules without a host or a verdict are ignored, and a null path is treated as empty. All input rows,
    including duplicates, and all input columns are preserved, except that columns with the four added
    names are overwritten. Empty input gives empty output.
    """
    path = F.coalesce("path", F.lit(""))
    rules = rules.filter(
        (F.length("host") > 0) & F.col("verdict").isin("allow", "block")
    )
    rules = rules.select(
        "verdict",
        "host",
        path.alias("path"),
        F.concat(lower_ascii(F.col("host")), path).alias("key"),
    )
    max_labels, lengths = rules.agg(
        F.max(F.size(F.split("host", r"\."))), F.collect_set(F.length("path"))
    ).first()
    keys = _candidate_rule_keys(max_labels or 1, sorted(lengths) or [0])

    parsed_pages = pages.withColumns(split_url(F.col("url")))
    try:
        rule_cascade = Cascade.build(
            rules, parsed_pages.select(F.explode(keys).alias("key")), **cascade_options
        )
        block_cascade = Cascade.build(
            rules.filter(F.col("verdict") == "block"), rules, **cascade_options
        )
    except CascadeTooLarge:
        return _apply_rules_by_join(parsed_pages, rules, keys, default)

    matches = F.transform(
        F.filter(keys, rule_cascade.contains),
        lambda key: F.struct(F.length(key), key.alias("rule")),
    )
    rule = F.col("rule")
    verdict = (
        F.when(rule.isNull(), default)
        .when(block_cascade.contains(rule), "block")
        .otherwise("allow")
    )
    return parsed_pages.withColumn("rule", F.array_max(matches)["rule"]).withColumn(
        "verdict", verdict
    )
