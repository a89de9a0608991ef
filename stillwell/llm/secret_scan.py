"""Detect credentials in text using only built-in DataFrame functions.

High-recall regexes extract candidates, and a random forest trained on labelled findings filters out false
positives such as placeholders, checksums, identifiers and long words.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stillwell.functions.binding import bind_once
from stillwell.llm.cluster import Workspace
from stillwell.llm.forest import Forest, fit_forest

# Published formats of well-known keys and tokens.
KEY_FORMATS = (
    r"(?:AKIA|ASIA)[0-9A-Z]{16}",
    r"AIza[\w-]{35}",
    r"gh[opsur]_\w{36,}",
    r"github_pat_\w{22,}",
    r"glpat-[\w-]{20,}",
    r"[rs]k_live_\w{16,}",
    r"xox[abprs]-[\w-]{10,}",
    r"eyJ[\w-]++\.eyJ[\w-]++\.[\w-]++",
    r"-----BEGIN [\s\S]{80,}",
)
# Context keywords that make a nearby candidate more or less likely to be a secret.
SECRET_WORDS = "apikey auth bearer credential key passphrase passwd password pwd secret token".split()
NON_SECRET_WORDS = "checksum commit digest etag fingerprint hash integrity md5 public revision sha1 sha256 uuid".split()
# Words commonly found in placeholders and identifiers.
DICTIONARY = """
    access account admin api app application auth base buffer build cache change client code com config
    connection context controller data database default demo dev document dummy email enter env environ error
    example factory fake false field file format function get handler hash header here hidden http index input
    insert item key length list load local login manager message model name new none null number object option
    pass password path placeholder private provider public read redacted removed replace request required reset
    response sample secret server service session set settings source src string test the this todo token true
    type undefined update user util value version xxx your
""".split()
# Path patterns that identify example files and deployment configuration.
EXAMPLE_PATH_PATTERN = r"test|example|sample|fixture|mock|docs?/|readme|\.md$|\.lock$"
CONFIG_PATH_PATTERN = r"\.env|config|settings|credential|secret|deploy|\.ya?ml$|\.properties$|\.ini$|\.pem$"

_KEY_LABEL = r"[A-Z ]{0,20}PRIVATE KEY-----"
# The search for the END marker stops at the next key and never backtracks, so it runs in linear time.
_TERMINATED_BODY = (
    rf"(?:[^-]++|(?!-----(?:BEGIN|END) {_KEY_LABEL})-)*+-----END {_KEY_LABEL}"
)
_KEY_HEADER = r"(?:Proc-Type|DEK-Info): [\w,-]++"
_KEY_INDENT = rf"[ \t]++(?={_KEY_HEADER}|[A-Za-z0-9+/]*+=*+(?:[\r\n\\\"']|$))"
_UNTERMINATED_BODY = (
    rf"(?:{_KEY_HEADER}|[A-Za-z0-9+/=]++|\\/|(?:[\r\n]|\\++[rn])(?:{_KEY_INDENT})?)*+"
)
_PRIVATE_KEY = rf"-----BEGIN {_KEY_LABEL}(?:{_TERMINATED_BODY}|{_UNTERMINATED_BODY})"
_URL_PASSWORD = r"(?<=\w:)[^\s\"'@/:]{4,}+(?=@\w)"
_ASSIGNED_VALUE = r"(?<=[=:] ?[\"']?)(?!//|Bearer )[!-~&&[^\"'`,;:=]]{6,}+={0,2}"
_LONG_TOKEN = (
    r"(?<![\w+/-])(?=[\w+/-]{16})(?![A-Z]?[a-z]++(?![\w+/-]))[\w+/.-]*[\w+/-]={0,2}"
)
CANDIDATE_PATTERN = "|".join(
    (_PRIVATE_KEY, _URL_PASSWORD, _ASSIGNED_VALUE, _LONG_TOKEN)
)
CONTEXT_CHARS = 40

FEATURES = (
    "length",
    "transitions",
    "digits",
    "capitals",
    "symbols",
    "variety",
    "dictionary_coverage",
    "known_format",
    "names_variable",
    "example_path",
    "settings_path",
    "assigned",
    "in_address",
    "secret_before",
    "harmless_nearby",
)


def fit_secret_forest(
    findings_df: DataFrame,
    max_rows: int = 50_000,
    n_trees: int = 21,
    depth: int = 8,
    seed: int = 0,
) -> Forest:
    """Train a random forest on findings whose `label` is 1 for a real secret and 0 for a false positive.

    The other columns come from `find_candidates`: `candidate`, `before`, `after` and `path`. Training uses a
    seeded sample of at most `max_rows` distinct findings. Rows without a candidate or a label are ignored.
    If no rows remain, the returned forest classifies every candidate as a secret.
    """
    columns = ["candidate", "before", "after", "path", "label"]
    labelled_df = findings_df.select(*columns[:-1], F.col("label").cast("int")).filter(
        "label IN (0, 1) AND candidate != ''"
    )
    sort_keys = [F.xxhash64(F.lit(seed), *columns), *columns]
    with Workspace(findings_df.sparkSession) as workspace:
        sample_df = workspace.store(
            labelled_df.distinct().orderBy(*sort_keys).limit(max_rows)
        )
        if sample_df.isEmpty():
            return Forest((1,))
        # Bootstrap sampling depends on partitioning, so use one sorted partition to get the same model on any cluster.
        sample_df = sample_df.coalesce(1).sortWithinPartitions(*sort_keys)
        train_df = sample_df.select(
            _features(*map(F.col, columns[:-1])).alias("features"), "label"
        )
        return fit_forest(train_df, n_trees, depth, seed)


def find_candidates(
    docs: DataFrame,
    forest: Forest,
    id_column: str = "doc_id",
    text_column: str = "text",
    path_column: str = "source",
) -> DataFrame:
    """Return every candidate with its `score`, the fraction of trees that classify it as a secret.

    The columns are `doc_id`, `path`, `start` and `length` in characters, the `candidate`, its `before` and
    `after` context, and `score`. Once labelled, the rows can be passed to `fit_secret_forest` for retraining.

    Null or empty text has no candidates, and long texts are never truncated. A null path matches no path
    pattern. Rows with a null id are still scanned, and rows are deduplicated by id, path and text.
    Other columns are ignored, and empty input produces an empty result.
    """
    text = F.col(text_column).cast("string")
    path = F.col(path_column).cast("string")
    extracted_df = docs.select(
        F.col(id_column).alias("doc_id"),
        path.alias("path"),
        F.xxhash64(text).alias("version"),
        bind_once(
            F.split(text, CANDIDATE_PATTERN),
            lambda gaps: _extract_candidates(text, gaps, path),
        ).alias("found"),
    )
    candidates_df = (
        extracted_df.select("doc_id", "path", "version", F.inline_outer("found"))
        .filter(F.isnotnull("candidate"))
        .distinct()
    )
    length = F.length("candidate")
    end_offset = F.sum(F.col("gap") + length).over(
        Window.partitionBy("doc_id", "path", "version").orderBy("number")
    )
    return candidates_df.select(
        "doc_id",
        "path",
        (end_offset - length).alias("start"),
        length.cast("long").alias("length"),
        "candidate",
        "before",
        "after",
        _score_candidates(forest, "array(features)")[0].alias("score"),
    )


def redact_secrets(
    docs: DataFrame,
    forest: Forest,
    threshold: float = 0.5,
    mask: str = "<REDACTED>",
    text_column: str = "text",
    path_column: str = "source",
) -> DataFrame:
    """Replace each candidate that scores at least `threshold` with `mask`. Does not require a shuffle.

    All rows, columns and other characters are preserved, and null text stays null.
    """
    text, path = (
        F.col("row")[name].cast("string") for name in (text_column, path_column)
    )
    extracted_df = (
        docs.select(F.struct("*").alias("row"))
        .withColumn("gaps", F.split(text, CANDIDATE_PATTERN))
        .withColumn("found", _extract_candidates(text, F.col("gaps"), path))
    )
    replacements = F.zip_with(
        "found.candidate",
        _score_candidates(forest, "found.features"),
        lambda candidate, score: F.when(score >= threshold, mask).otherwise(candidate),
    )
    redacted = F.array_join(
        F.zip_with(
            "gaps", replacements, lambda gap, candidate: F.concat_ws("", gap, candidate)
        ),
        "",
    )
    # Avoid ending the plan in `inline`: Spark's column pruning would leak the intermediate columns into the result.
    return extracted_df.select(
        F.explode(F.array(F.col("row").withField(text_column, redacted))).alias("row")
    ).select("row.*")


def _extract_candidates(text: Column, gaps: Column, path: Column) -> Column:
    """Return an array of candidates with context and features. `gaps` is the text split on `CANDIDATE_PATTERN`."""

    def add_features(match: Column) -> Column:
        return match.withField(
            "features",
            _features(match["candidate"], match["before"], match["after"], path),
        )

    candidates = bind_once(
        F.regexp_extract_all(text, F.lit(CANDIDATE_PATTERN), 0),
        lambda matches: _attach_context(matches, gaps),
    )
    return F.when(F.size(gaps) == 1, F.array()).otherwise(
        F.transform(candidates, add_features)
    )


def _attach_context(matches: Column, gaps: Column) -> Column:
    """Attach `CONTEXT_CHARS` characters of context to each side of every match, including any other matches.

    Taking substrings would rescan the text from the start for every match. Instead, the context is built from
    the heads and tails of neighbouring segments, where a segment is a gap followed by its match. Matches are
    never empty, so `CONTEXT_CHARS` segments on each side are enough.
    """
    width = F.lit(CONTEXT_CHARS)

    def get_segment_ends(gap: Column, match: Column) -> Column:
        segment = F.concat_ws("", gap, match)
        return F.struct(
            F.left(segment, width).alias("head"), F.right(segment, width).alias("tail")
        )

    def build_candidate_struct(
        candidate: Column, index: Column, segment_ends: Column
    ) -> Column:
        n_preceding = F.least(index, width)
        preceding_text = F.array_join(
            F.slice(segment_ends, index - n_preceding + 1, n_preceding)["tail"], ""
        )
        following_text = F.array_join(
            F.slice(segment_ends, index + 2, width)["head"], ""
        )
        return F.struct(
            index.alias("number"),
            F.length(gaps[index]).alias("gap"),
            candidate.alias("candidate"),
            F.right(F.concat(preceding_text, gaps[index]), width).alias("before"),
            F.left(following_text, width).alias("after"),
        )

    return bind_once(
        F.zip_with(gaps, matches, get_segment_ends),
        lambda segment_ends: F.transform(
            matches,
            lambda candidate, index: build_candidate_struct(
                candidate, index, segment_ends
            ),
        ),
    )


def _features(candidate: Column, before: Column, after: Column, path: Column) -> Column:
    length = F.length(candidate)

    def match_ratio(pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(candidate, pattern, "")) / length

    line_context = F.concat_ws(
        " ", F.substring_index(before, "\n", -1), F.substring_index(after, "\n", 1)
    )
    feature_exprs = {
        "length": length,
        "transitions": (
            F.regexp_count(candidate, F.lit("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+")) - 1
        )
        / length,
        "digits": match_ratio("[0-9]"),
        "capitals": match_ratio("[A-Z]"),
        "symbols": match_ratio("[^a-zA-Z0-9]"),
        "variety": F.size(F.array_distinct(F.split(candidate, "")))
        / F.least(length, F.lit(16)),
        "dictionary_coverage": match_ratio(
            f"(?i){'|'.join(sorted(DICTIONARY, key=len, reverse=True))}"
        ),
        "known_format": candidate.rlike(f"^(?:{'|'.join(KEY_FORMATS)})"),
        "names_variable": candidate.rlike(r"^[$<{%\[]|\w[(\[]|^[a-zA-Z_]+\.[a-zA-Z_]"),
        "example_path": path.rlike(f"(?i){EXAMPLE_PATH_PATTERN}"),
        "settings_path": path.rlike(f"(?i){CONFIG_PATH_PATTERN}"),
        "assigned": before.rlike("[=:] ?[\"']?$"),
        "in_address": before.rlike(r"://[^\s/]*:$") & after.startswith("@"),
        "secret_before": before.rlike(
            rf"(?i)(?:{'|'.join(SECRET_WORDS)})[\w-]*\W{{1,5}}$"
        ),
        "harmless_nearby": line_context.rlike(
            f"(?i)(?<![a-z])(?:{'|'.join(NON_SECRET_WORDS)})(?![a-z])"
        ),
    }
    return F.array(
        *(F.zeroifnull(feature_exprs[name].cast("double")) for name in FEATURES)
    )


def _score_candidates(forest: Forest, feature_vectors_sql: str) -> Column:
    """Score each feature vector in the array given by the SQL expression `feature_vectors_sql`."""
    features = [f"measured[{index}]" for index in range(len(FEATURES))]
    return F.expr(
        f"transform({feature_vectors_sql}, measured -> {forest.sql(features)})"
    )
