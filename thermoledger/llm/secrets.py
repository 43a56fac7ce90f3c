"""Scans texts for credentials. Built-in functions only.

Broad patterns propose candidates, most of which are hashes, identifiers or placeholders. A random
forest, trained on findings that people have labelled, removes those false positives by a candidate's
length, character transitions, dictionary coverage, path and neighbouring words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermoledger.llm.columns import (
    stash_columns,
    let,
    restore_columns,
    row_key,
    text_or_empty,
)
from thermoledger.llm.forest import SqlForest
from thermoledger.llm.matches import locate_matches, mask_spans
from thermoledger.llm.scratch import ScratchSpace

# Words that are common in identifiers and placeholders, and rare in random strings.
DICTIONARY = """abstract access account admin api application auth base bean builder cache change class client code
    config connection content context controller create current data default demo dummy enter environ error event
    example factory fake false field file format get handler here http index input insert instance item java key
    list load local login manager message method model module name none null number object option pass password
    path placeholder please private process property provider public read redacted replace request resource response
    result sample secret server service session set settings string system test text the this token true type
    undefined update user util value version with word your""".split()
# How well-known services begin their keys.
KEY_PREFIXES = r"A[KS]IA|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|AIza|eyJ|npm_|-----BEGIN"
SECRET_WORDS = "pass(?:word|wd|phrase)?|pwd|secret|token|key|credentials?|bearer|auth(?:orization)?"
HARMLESS_WORDS = r"commit|sha\d*|md5|checksum|digest|hash|etag|uuid|(?:request|trace|order|build)[ _-]?id|revision"
EXAMPLE_WORDS = "example|sample|dummy|fake|placeholder"

_TOKEN_CHAR = "[A-Za-z0-9+/_-]"
_ASSIGNMENT_OPERATOR = r"""["']?\h*+[=:](?:[=>]++(?=[\h"']))?+"""
# What stands between a name and its value, up to an opening quote.
_VALUE_PREFIX = rf"{_ASSIGNMENT_OPERATOR}\h*+(?i:bearer\h++)?+"
# The end of a secret word that is being assigned to. The cheap conditions come first.
_SECRET_NAME_END = rf"(?<=[A-Za-z])(?={_ASSIGNMENT_OPERATOR})(?<=(?i:{SECRET_WORDS}))"
_NEXT_FIELD = r"""["']?[,;]["']?[\w.-]++["']?[=:]"""
_QUOTED_VALUE = "|".join(
    rf"{quote}(?:[^{quote}\\\n]++|\\.)++(?={quote})" for quote in "\"'"
)
_UNQUOTED_VALUE = (
    rf"""(?!(?:""|'')(?!["'])|{_NEXT_FIELD})"""
    rf"""\S*?[^\s"',;.](?=["',;.]*+(?!\S)|{_NEXT_FIELD}|{_SECRET_NAME_END})"""
)
_PLAIN_CHAR = r"""[^\s"',;@]"""
_CANDIDATE_PATTERN = "|".join(
    [
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
        # The password in a URL, which ends at the last @ before the host.
        r""":(?<=://[^\s/:]{0,255}:)[^\s/"']+(?=@)""",
        # The whole value assigned to a secret word, however short.
        rf"{_SECRET_NAME_END}{_VALUE_PREFIX}(?:{_QUOTED_VALUE}|{_UNQUOTED_VALUE})",
        # The value of any other assignment. It stops short of an assignment to a secret word.
        rf"""(?=[^\s"'/=:])(?<=[=:] ?["']?)(?!{_PLAIN_CHAR}{{1,7}}{_SECRET_NAME_END})"""
        rf"""{_PLAIN_CHAR}{{7,}}?[^\s"',;@.](?=\.*+(?!{_PLAIN_CHAR})|{_SECRET_NAME_END})""",
        # A long token that is more than a word in lower case or with one capital.
        rf"(?<!{_TOKEN_CHAR})(?={_TOKEN_CHAR}{{20}})(?![A-Za-z][a-z]*+(?!{_TOKEN_CHAR})){_TOKEN_CHAR}++(?:\.{_TOKEN_CHAR}{{8,}}+)*+"
        rf"(?:{_SECRET_NAME_END}|={{0,2}})",
    ]
)


def find_candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """(key, doc_id, path, start, end, value, before, after): findings to label, or to put to a forest."""
    texts = docs.select(
        row_key(F.xxhash64(path)).alias("key"),
        "doc_id",
        F.col(path).cast("string").alias("path"),
        text_or_empty().alias("text"),
    )
    clue = f"[=:]|-----BEGIN|(?<!{_TOKEN_CHAR}){_TOKEN_CHAR}{{20}}"
    found = locate_matches(
        texts, {"secret": (clue, _CANDIDATE_PATTERN)}, "doc_id", "path"
    )
    # A lookbehind cannot span any number of blanks, so they are matched, and moved to the context here.
    lead = F.regexp_extract("value", rf"""^{_VALUE_PREFIX}["']?""", 0)
    # A long name is a candidate itself, and still introduces its value.
    name = F.when(
        F.col("before") == "",
        F.lag("value").over(Window.partitionBy("key", "kind").orderBy("start")),
    )
    return found.withColumns(
        {
            "start": F.col("start") + F.length(lead),
            "value": F.substr("value", F.length(lead) + 1),
            "before": F.concat_ws("", name, "before", lead),
        }
    ).drop("kind")


def build_features() -> dict[str, Column]:
    """What the forest sees of a finding's ``value``, ``path``, ``before`` and ``after``; nulls count as empty."""
    value, path, before, after = (
        F.coalesce(name, F.lit("")) for name in ("value", "path", "before", "after")
    )
    length = F.greatest(F.length(value), F.lit(1))

    def rate(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    def small_steps(codes: Column) -> Column:
        return F.size(
            F.filter(codes, lambda code, at: F.abs(code - F.get(codes, at - 1)) <= 1)
        )

    def introduced_by(words: str) -> Column:
        return before.rlike(rf"(?i)(?:{words})(?:\W+is)?\W*\z")

    characters = F.split(value, "")
    in_dictionary = "(?i)" + "|".join(sorted(DICTIONARY, key=len, reverse=True))
    return {
        "length": length,
        "class_transitions": rate("[a-z]++|[A-Z]++|[0-9]++|[^A-Za-z0-9]++"),
        "letter_digit_transitions": rate("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "vowel_transitions": rate(
            "(?i)[aeiou](?=[b-df-hj-np-tv-z])|[b-df-hj-np-tv-z](?=[aeiou])"
        ),
        "sequential_transitions": let(
            F.transform(characters, lambda c: F.ascii(c)), small_steps
        )
        / length,
        "distinct_characters": F.size(F.array_distinct(characters)),
        "digits": rate("[0-9]"),
        "code_punctuation": rate(r"[.(){}<>\[\]]"),
        "known_prefix": value.rlike(f"^(?:{KEY_PREFIXES})"),
        "dictionary_coverage": 1
        - F.length(F.regexp_replace(value, in_dictionary, "")) / length,
        "example_path": path.rlike(
            "(?i)(?:^|[^a-z])(?:tests?|specs?|fixtures?|mocks?|examples?|docs?)(?:[^a-z]|$)"
        ),
        "generated_path": path.rlike(
            r"(?i)vendor/|node_modules/|[.-]lock\b|\.min\.|\.sum$"
        ),
        "settings_path": path.rlike(
            r"(?i)\.(?:env|ya?ml|ini|properties|toml|pem)\b|config|settings|credentials"
        ),
        "secret_word_before": introduced_by(SECRET_WORDS),
        "harmless_word_before": introduced_by(HARMLESS_WORDS),
        "example_word_near": F.concat_ws(" ", before, after).rlike(
            rf"(?i)(?<![\w.@])(?:{EXAMPLE_WORDS})\b(?!\.\w)"
        ),
        "in_url": before.rlike(r"://[^\s/]*:\z") & after.startswith("@"),
    }


def _feature_array() -> Column:
    return F.array(
        *(feature.cast("double") for feature in build_features().values())
    ).alias("features")


def train_secret_classifier(
    findings: DataFrame,
    max_findings: int = 20_000,
    trees: int = 30,
    depth: int = 9,
    seed: int = 0,
) -> SqlForest:
    """Fit the forest on labelled findings: (value, path, before, after, is_secret).

    At most ``max_findings`` are used, chosen by a hash so that reruns agree. Those without a label
    are left out. With no findings at all, the forest removes nothing.
    """
    described = ("value", "path", "before", "after", "is_secret")
    labelled = findings.select(*described).filter(F.isnotnull("is_secret"))
    sample = labelled.orderBy(F.xxhash64(*described, F.lit(seed))).limit(max_findings)
    examples = sample.select(_feature_array(), F.col("is_secret").alias("label"))
    return SqlForest.train(
        ScratchSpace(findings.sparkSession, "secrets").write(examples, "examples"),
        trees,
        depth,
        seed,
    )


def _with_secret_spans(
    docs: DataFrame, forest: SqlForest, path: str, threshold: float
) -> DataFrame:
    scratch = ScratchSpace(docs.sparkSession, "secrets")
    candidates = scratch.write(
        find_candidates(docs, path).select("key", "start", "end", _feature_array()),
        "features",
    )
    span = F.struct(F.lit("secret").alias("kind"), "start", "end", "probability")
    judged = (
        candidates.withColumn("probability", forest.probability("features"))
        .groupBy("key")
        .agg(
            F.count("*").alias("n_candidates"),
            F.sort_array(
                F.collect_list(F.when(F.col("probability") > threshold, span))
            ).alias("spans"),
        )
    )
    rows = stash_columns(docs, key=row_key(F.xxhash64(path)), text=F.col("text"))
    return rows.join(scratch.write(judged, "spans"), "key", "left").withColumns(
        {
            "n_candidates": F.coalesce("n_candidates", F.lit(0)),
            "spans": F.coalesce("spans", F.array()),
        }
    )


def scan_secrets(
    docs: DataFrame, forest: SqlForest, path: str = "source", threshold: float = 0.5
) -> DataFrame:
    """Every row of ``docs`` (doc_id, text, path) with ``n_candidates`` and the ``spans`` judged to be secrets.

    A span is (kind, start, end, probability), in code points, end exclusive; the secret itself is
    not repeated. Null and empty texts have none, and a null path counts as empty. Repeated rows come
    back repeated, and ids may be null. Other columns pass through unless a result replaces them.
    """
    found = _with_secret_spans(docs, forest, path, threshold)
    return restore_columns(
        found, n_candidates=F.col("n_candidates"), spans=F.col("spans")
    )


def mask_secrets(
    docs: DataFrame, forest: SqlForest, path: str = "source", threshold: float = 0.5
) -> DataFrame:
    """``docs`` with ``[SECRET]`` in place of every span that :func:`scan_secrets` finds."""
    return restore_columns(
        _with_secret_spans(docs, forest, path, threshold),
        text=mask_spans(F.col("text"), F.col("spans")),
    )
