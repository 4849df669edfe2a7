"""URL filtering with a small set of site-level rules and an arbitrarily large blocklist of individual URLs.

A Bloom filter built from the blocklist rules out nearly all unlisted pages map-side. Only the candidate matches are
joined with the blocklist to remove false positives.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.bloom import BloomFilter, BloomFilterConfig
from starmart.llm.frames import ProjectionBuilder, ascii_lower, text_or_empty
from starmart.llm.lookups import Lookup
from starmart.sources.scratch import materialize, materialize_with_metrics

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)\??([^#]*)"

# Query parameters that track the traffic source and do not identify the page.
_TRACKING_PARAMETER = r"(?i)^(?:utm_[^=]*|fbclid|gclid|msclkid|mc_cid|mc_eid)(?:=|\z)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and all its subdomains, matching paths that start with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if (
            self.verdict not in (ALLOW, BLOCK)
            or not self.host
            or self.host != self.host.lower()
        ):
            raise ValueError(
                f"a rule needs the verdict {ALLOW} or {BLOCK}, and a host in lower case"
            )

    @property
    def name(self) -> str:
        return self.host + self.path


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no ``://``.

    Strips the scheme, user info, ``www.``, default ports, fragment and tracking parameters. Lowercases the host,
    normalizes percent-encoding, dot segments and repeated or trailing slashes, and sorts the query parameters.
    """
    authority, path, query = (
        F.regexp_extract(url, _HOST_PATH_QUERY, group) for group in (1, 2, 3)
    )
    host = F.regexp_replace(
        ascii_lower(F.substring_index(authority, "@", -1)),
        r"^www\.|\.?(?::80|:443|:)?\z",
        "",
    )
    parameters = F.filter(
        F.split(_normalize_percent_encoding(query), "&"),
        lambda x: (x != "") & ~x.rlike(_TRACKING_PARAMETER),
    )
    host_and_path = F.concat_ws(
        "/", host, _path_segments(_normalize_percent_encoding(path))
    )
    sorted_query = F.regexp_replace(
        F.array_join(F.sort_array(parameters), "&"), r"(?s)^(?=.)", "?"
    )
    return F.when(url.contains("://"), F.concat(host_and_path, sorted_query))


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    bloom_size: BloomFilterConfig = BloomFilterConfig(),
) -> DataFrame:
    """Allow or block each row of ``pages`` (``page_id``, ``url``) using ``rules`` and a ``blocklist`` (``url``).

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``listed`` and ``canonical_url``. The host runs from
    the first ``://`` to the next slash, ``?`` or ``#`` and is ASCII-lowercased; the path continues to ``?`` or ``#``.
    The longest matching rule takes precedence, with ties broken by the longer host, then block over allow. If no rule
    matches, a page is blocked when its canonical URL matches that of a blocklist entry.

    URLs that are null or lack ``://`` get an empty host and path, and are allowed. Blocklist entries may omit the
    scheme; null, empty and duplicate entries are ignored. Duplicate rows in ``pages`` are preserved.
    """
    entry = F.trim(text_or_empty("url"))
    with_scheme = F.when(entry.rlike(r"^[^/?#]*://"), entry).otherwise(
        F.concat(F.lit("://"), entry)
    )
    entries = blocklist.filter(entry != "").select(
        canonicalize_url(with_scheme).alias("canonical_url")
    )
    blocklist_urls, metrics = materialize_with_metrics(
        entries.distinct(), n=F.count("*")
    )
    key = F.col("canonical_url")
    bloom = BloomFilter.of(blocklist_urls, key, bloom_size.n_blocks(metrics["n"]))

    probed = bloom.probe(_parse_urls(pages), key, "listed")
    bloom_misses = probed.filter(~F.col("listed"))
    checked = bloom_misses.unionByName(
        _verify_blocklist_hits(probed.filter("listed").drop("listed"), blocklist_urls)
    )

    rule = _first_matching_rule(rules)
    verdict = F.coalesce(
        rule["verdict"], F.when(F.col("listed"), BLOCK).otherwise(ALLOW)
    )
    return checked.select(
        "page_id",
        "host",
        "path",
        rule["rule"].alias("rule"),
        verdict.alias("verdict"),
        "listed",
        key,
    )


def _parse_urls(pages: DataFrame) -> DataFrame:
    builder = ProjectionBuilder(pages.select("page_id", "url"))
    url = builder.bind(text_or_empty("url"))
    host, path = (F.regexp_extract(url, _HOST_PATH_QUERY, group) for group in (1, 2))
    parts = {
        "host": ascii_lower(host),
        "path": path,
        "canonical_url": canonicalize_url(url),
    }
    return builder.finish(
        **{name: builder.bind(part) for name, part in parts.items()}
    ).drop("url")


def _verify_blocklist_hits(
    candidates: DataFrame, blocklist_urls: DataFrame
) -> DataFrame:
    """Add an exact ``listed`` flag to the Bloom filter hits. URLs are deduplicated before the blocklist join."""
    digest = F.unhex(F.sha2("canonical_url", 256)).alias("digest")
    hits = materialize(candidates)
    url_counts = hits.groupBy("canonical_url").agg(F.count("*").alias("n_rows"))
    matches = blocklist_urls.join(url_counts.hint("shuffle_hash"), "canonical_url")
    match_lookup = Lookup.store(matches.select(digest, "n_rows"), "digest")
    joined = match_lookup.join(
        hits.select("*", digest), "digest", "left", n_rows="n_rows"
    )
    return joined.withColumn("listed", F.col("n_rows").isNotNull()).drop(
        "digest", "n_rows"
    )


def _first_matching_rule(rules: Sequence[UrlRule]) -> Column:
    host, path = F.col("host"), F.col("path")
    by_precedence = sorted(
        rules,
        key=lambda rule: (-len(rule.name), -len(rule.host), rule.verdict != BLOCK),
    )
    matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in by_precedence
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _normalize_percent_encoding(text: Column) -> Column:
    """Decode percent-encoded unreserved characters (letters, digits and ``-._~``) and uppercase all other escapes."""

    def normalize_escape(part: Column) -> Column:
        hex_digits = F.substr(part, F.lit(2), F.lit(2))
        rest = F.substr(part, F.lit(4))
        character = F.unhex(hex_digits).cast("string")
        escape = F.when(character.rlike(r"[\w.~-]"), character).otherwise(
            F.concat(F.lit("%"), F.upper(hex_digits))
        )
        return F.when(part.rlike(r"^%\p{XDigit}{2}"), F.concat(escape, rest)).otherwise(
            part
        )

    return F.array_join(F.transform(F.split(text, "(?=%)"), normalize_escape), "")


def _path_segments(path: Column) -> Column:
    """Split a path into non-empty segments, resolving ``.`` and ``..``."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        return F.when(segment == "..", parent).otherwise(F.array_append(acc, segment))

    segments = F.filter(F.split(path, "/"), lambda segment: ~segment.isin("", "."))
    return F.when(
        path.contains("/.."),
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment),
    ).otherwise(segments)
