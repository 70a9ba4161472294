"""Allow or block URLs by rule, falling back to a classifier over the words in the host and path.

Names such as ``bestcasinobonus`` are segmented into their most likely words with the Viterbi algorithm under a
unigram model. Multinomial naive Bayes then sums each word's log odds of blocking.

Both vocabularies grow with the data, so they stay in DataFrames and rare words are not pruned. Each distinct name
looks up its candidate words with a join and is segmented once, regardless of how many URLs contain it.
"""

import json
import math
import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    explode,
    from_json,
    get,
    left,
    length,
    lit,
    log,
    map_from_entries,
    md5,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rint,
    sequence,
    struct,
    unhex,
    url_decode,
    when,
)

from yearfit.llm.batches import ascii_lower, text_or_empty
from yearfit.operators.small import broadcast_if_small, table_from_rows
from yearfit.session import checkpoint, scratch_space, ship_package, write_table

# Broadcast word and digest tables up to this many rows (about 30 MB); larger ones use a shuffle join.
MAX_BROADCAST_ROWS = 500_000
MAX_WORD_LENGTH = 24

# Costs in nats of an out-of-vocabulary word: one per letter, and one for starting the word.
_UNKNOWN_LETTER_COST = math.log(26)
_UNKNOWN_WORD_COST = math.log(1000)

# Log odds are quantized to this step so that their sums are exact and independent of order.
_LOG_ODDS_STEP = 2**-24

# Matches comments, scripts and styles (to the end of the page if unclosed), tags and character references.
_MARKUP_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<(script|style)(?=[\s>]).*?(?:</\1\s*>|\z)|<[a-z/!?][^<>]*+>|&#?\w++;"

# Seed words for blocked sites (adult, advertising, gambling, pharmacy, piracy and scams) and for benign ones.
_BLOCKED_WORDS = (
    "ads adserver adult affiliate banner bet bets betting blackjack bonus cams cash casino cheap cialis click crack "
    "doorway escort farm free gambling giveaway hookup jackpot keygen loans lottery malware nude payday pharmacy "
    "phishing pills poker popup porn prize replica roulette scam sex slots spam steroids torrent track tracker viagra "
    "warez win winner xxx"
).split()
_ALLOWED_WORDS = (
    "about academy archive art article books city club college community council county course culture daily data "
    "design docs education essex event family food forum foundation garden guide health help history home institute "
    "journal language law learn library local magazine manual museum music nature news open people photo project "
    "public recipe report research review roads school science software sport story sussex team tech theatre times "
    "travel university weather wiki window wine winter world"
).split()
_NEUTRAL_WORDS = "best blog com get hub my net now online org page shop site the top web www your".split()


class UrlRule(NamedTuple):
    """An allow or block ``verdict`` for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlClassifier:
    """Naive Bayes model: the ``prior`` log odds of blocking and a materialized ``word, log_odds`` table."""

    segmenter: DataFrame
    prior: float
    evidence: DataFrame


def segment_name(name: str, costs: Mapping[str, float]) -> list[str]:
    """Return the minimum-cost segmentation into words in ``costs`` and out-of-vocabulary spans, in linear time."""
    best_costs, backpointers = [0.0], [0]
    best_unknown = (math.inf, 0)
    for end in range(1, len(name) + 1):
        cost, start = min(
            best_unknown, (best_costs[end - 1] + _UNKNOWN_WORD_COST, end - 1)
        )
        best = best_unknown = (cost + _UNKNOWN_LETTER_COST, start)
        for start in range(max(end - MAX_WORD_LENGTH, 0), end):
            if (cost := costs.get(name[start:end])) is not None:
                best = min(best, (best_costs[start] + cost, start))
        best_costs.append(best[0])
        backpointers.append(best[1])
    words, end = [], len(name)
    while end:
        words.append(name[backpointers[end] : end])
        end = backpointers[end]
    return words[::-1]


def extract_page_text(html: Column | str) -> Column:
    """Extract the full text of a page, including title and body, replacing each piece of markup with a space."""
    return regexp_replace(text_or_empty(html), _MARKUP_PATTERN, " ")


def train_segmenter(texts: DataFrame, text_column: str = "text") -> DataFrame:
    """Fit a unigram model and materialize it as ``word, cost``: the negative log probability of each run of A-Z.

    Runs longer than ``MAX_WORD_LENGTH`` letters are ignored.
    """
    runs = texts.select(
        explode(_extract_letter_runs(text_or_empty(text_column))).alias("word")
    )
    counts = checkpoint(
        runs.filter(length("word") <= MAX_WORD_LENGTH).groupBy("word").count()
    )
    total = counts.agg(F.sum("count")).first()[0] or 0
    return counts.select("word", log(total / col("count")).alias("cost"))


def segment_names(names: DataFrame, segmenter: DataFrame) -> DataFrame:
    """Add the most likely segmentation as ``words``. Each ``name`` must be unique and contain only a-z."""
    ship_package(names.sparkSession)
    segment_udf = arrow_udf(_segment_name_batch, "array<string>").asNondeterministic()
    keyed = names.withColumn("digest", _hash_key("name"))
    substrings = regexp_extract_all("name", lit(f"(?=(.{{1,{MAX_WORD_LENGTH}}}))"), 1)
    word_costs = (
        keyed.select("digest", explode(array_distinct(substrings)).alias("stretch"))
        .withColumn("size", explode(sequence(lit(1), length("stretch"))))
        .select("digest", left("stretch", "size").alias("word"))
        .join(broadcast_if_small(segmenter, MAX_BROADCAST_ROWS), "word")
        .groupBy("digest")
        .agg(map_from_entries(collect_set(struct("word", "cost"))).alias("costs"))
    )
    return keyed.join(word_costs, "digest", "left").select(
        *names.columns, segment_udf("name", "costs").alias("words")
    )


def train_url_classifier(labelled: DataFrame, segmenter: DataFrame) -> UrlClassifier:
    """Fit naive Bayes with add-one smoothing on ``url, blocked`` rows. Rows with a null label are ignored."""
    train = labelled.filter(col("blocked").isNotNull())
    count_aggs = [
        count_if("blocked").alias("bad"),
        count_if(~col("blocked")).alias("good"),
    ]
    n_blocked, n_allowed = train.agg(*count_aggs).first()
    names = (
        train.select("blocked", explode(_extract_url_names(col("url"))).alias("name"))
        .groupBy("name")
        .agg(*count_aggs)
    )
    words = segment_names(names, segmenter).withColumn("word", explode("words"))
    counts = checkpoint(
        words.groupBy("word").agg(
            *[(F.sum(label) + 1).alias(label) for label in ("bad", "good")]
        )
    )
    class_ratio = counts.agg(F.sum("good") / F.sum("bad")).first()[0] or 1.0
    log_odds = (
        rint(log(class_ratio * col("bad") / col("good")) / _LOG_ODDS_STEP)
        * _LOG_ODDS_STEP
    )
    evidence = counts.select("word", log_odds.alias("log_odds"))
    return UrlClassifier(
        segmenter, math.log((n_blocked + 1) / (n_allowed + 1)), evidence
    )


def generate_synthetic_urls(
    spark: SparkSession, size: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate synthetic ``url, blocked`` rows, 25% of them blocked, for a crawl with no labelled URLs.

    Each class samples a few words from the other, so one suspicious word among benign ones does not block a URL.
    """
    rng, rows = random.Random(seed), []
    for i in range(size):
        blocked = i % 4 == 0
        vocabs = [_BLOCKED_WORDS, _ALLOWED_WORDS, _NEUTRAL_WORDS]
        words = [
            rng.choice(vocab)
            for vocab in rng.choices(
                vocabs, [60, 6, 34] if blocked else [4, 62, 34], k=5
            )
        ]
        rows.append(("https://{}.{}-{}.example/{}/{}".format(*words), blocked))
    return table_from_rows(spark, "url string, blocked boolean", rows)


def classify_urls(
    pages: DataFrame,
    classifier: UrlClassifier,
    rules: Sequence[UrlRule] = (),
    url_column: str = "url",
    output: str = "judgement",
) -> DataFrame:
    """Add or replace ``output``, a struct of each URL's ``host``, ``path``, ``rule``, ``verdict`` and ``log_odds``.

    The longest matching rule applies, with ties going to the first. If none matches, a URL is blocked when its log
    odds are above 0. A null URL, or one without ``://``, has an empty host and path and is classified by the prior.
    URLs are not truncated, duplicate rows are classified independently, other columns pass through, and empty
    input produces empty output.
    """
    temp_cols = [
        name + "_" * max(map(len, [output, *pages.columns]))
        for name in ("host", "path", "spelling", "evidence")
    ]
    url, (host, path, signature, evidence) = col(url_column), map(col, temp_cols)
    scores = _compute_log_odds_by_signature(
        pages.select(_extract_url_names(url).alias("names")), classifier
    ).toDF(*temp_cols[2:])
    log_odds = classifier.prior + coalesce(evidence, lit(0.0))
    rule = _match_longest_rule(rules, host, path)
    classification = struct(
        host.alias("host"),
        path.alias("path"),
        concat(rule["host"], rule["path"]).alias("rule"),
        coalesce(rule["verdict"], when(log_odds > 0, "block").otherwise("allow")).alias(
            "verdict"
        ),
        log_odds.alias("log_odds"),
    )
    return (
        pages.join(
            broadcast_if_small(scores, MAX_BROADCAST_ROWS),
            _url_signature(_extract_url_names(url)) == signature,
            "left",
        )
        .withColumns(dict(zip(temp_cols, parse_host_and_path(url))))
        .withColumn(output, classification)
        .drop(*temp_cols)
    )


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Return the ASCII-lowercased host (first ``://`` up to ``/``, ``?`` or ``#``) and path (up to ``?`` or ``#``)."""
    host, path = (
        regexp_extract(text_or_empty(url), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return ascii_lower(host), path


def _extract_letter_runs(text: Column) -> Column:
    return regexp_extract_all(ascii_lower(text), lit("[a-z]+"), 0)


def _extract_url_names(url: Column) -> Column:
    """Extract runs of letters from the percent-decoded host and path. An invalid ``%`` acts as a separator."""
    text = regexp_replace(
        concat_ws(" ", *parse_host_and_path(url)), "%(?![0-9A-Fa-f]{2})", " "
    )
    return _extract_letter_runs(url_decode(text))


def _hash_key(text: Column | str) -> Column:
    """Hash a string of any length to a fixed-size join key."""
    return unhex(md5(text))


def _url_signature(names: Column | str) -> Column:
    """Hash a URL's names. URLs that differ only in digits and punctuation share a signature, and thus a score."""
    return _hash_key(array_join(names, " "))


def _segment_name_batch(names: pa.Array, costs: pa.Array) -> pa.Array:
    words = [
        segment_name(name.as_py(), dict(word_costs.as_py() or ()))
        for name, word_costs in zip(names, costs)
    ]
    return pa.array(words, pa.list_(pa.string()))


def _compute_log_odds_by_signature(
    urls: DataFrame, classifier: UrlClassifier
) -> DataFrame:
    """Materialize ``spelling, log_odds`` per signature, for ``urls`` whose ``names`` contain an in-vocabulary word."""

    def sum_log_odds(
        df: DataFrame, group_key: str, join_key: str, evidence: DataFrame
    ) -> DataFrame:
        joined = df.join(broadcast_if_small(evidence, MAX_BROADCAST_ROWS), join_key)
        return joined.groupBy(group_key).agg(F.sum("log_odds").alias("log_odds"))

    with scratch_space(urls.sparkSession) as result_path:
        signatures = checkpoint(
            urls.distinct().withColumn("spelling", _url_signature("names"))
        )
        occurrences = signatures.select("spelling", explode("names").alias("name"))
        names = segment_names(
            occurrences.select("name").distinct(), classifier.segmenter
        ).withColumn("name", _hash_key("name"))
        name_scores = checkpoint(
            sum_log_odds(
                names.withColumn("word", explode("words")),
                "name",
                "word",
                classifier.evidence,
            )
        )
        return write_table(
            sum_log_odds(
                occurrences.withColumn("name", _hash_key("name")),
                "spelling",
                "name",
                name_scores,
            ),
            result_path,
        )


def _match_longest_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> Column:
    def matches(rule: Column) -> Column:
        host_matches = (host == rule["host"]) | host.endswith(
            concat(lit("."), rule["host"])
        )
        return host_matches & path.startswith(rule["path"])

    sorted_rules = [
        rule._asdict()
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    rules_col = from_json(
        lit(json.dumps(sorted_rules)),
        "array<struct<verdict: string, host: string, path: string>>",
    )
    return get(F.filter(rules_col, matches), 0)
