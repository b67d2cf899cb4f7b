"""Secret detection and redaction using native Spark expressions.

A high-recall regex extracts candidates: assigned values, long tokens and private keys. Most are false
positives (checksums, names, placeholders), so a random forest trained on labelled findings classifies
each by its length, character transitions, dictionary coverage, path and surrounding words. The trees
are compiled into a single SQL expression, so scanning needs no model runtime and shuffles no text.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    greatest,
    inline_outer,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from meterlake.llm.columns import (
    bounded_sample,
    count_chars,
    unique_column_name,
    bind_once,
    column_or_null,
    text_or_empty,
)

REDACTED = "[SECRET]"

_TOKEN_CHAR = r"[\w+/-]"
_SECRET_NAME = (
    "pass|passwd|password|passphrase|pwd|secret|token|key|credential|credentials"
)
# Require a PEM body of long lines, since the header alone can appear in ordinary text.
_PEM_SEPARATOR = r"(?:\s|\\[nr])*+"
_PRIVATE_KEY = (
    rf"-----BEGIN [A-Z ]{{0,20}}PRIVATE KEY-----(?:{_PEM_SEPARATOR}(?:[\w+/=]{{16,}}+|\w++-\w++: [\w,-]++))++"
    rf"(?:{_PEM_SEPARATOR}[\w+/=]*+{_PEM_SEPARATOR}-----END [A-Z ]{{0,20}}KEY-----)?"
)
# Value prefixes: an assignment operator, the closing bracket of a tag, or a command-line option.
_ASSIGNMENT_OPERATOR = r"""["']?+(?:[ \t]*+(?:=>|:=|[=:])|>)[ \t]*+"""
_SECRET_CLI_OPTION = rf"--(?=[a-z])[a-z-]++(?<={_SECRET_NAME})[ \t]++(?![=:])"
_ASSIGNMENT_PREFIX = rf"""^(?:{_ASSIGNMENT_OPERATOR}|{_SECRET_CLI_OPTION})["']?"""
# After a secret keyword, match the entire value: up to the closing quote, or up to the next
# whitespace or key-value pair, excluding trailing punctuation.
_NAMED_SECRET = (
    rf"""(?:(?=["']?[ \t]*+[=:>])(?<=(?i:{_SECRET_NAME}))(?>{_ASSIGNMENT_OPERATOR})|{_SECRET_CLI_OPTION})["']?+(?!\w++://)"""
    r"""(?:(?<=")(?:[^"\\\n]|\\.)++(?=")|(?<=')[^'\n]++(?=')"""
    r"""|(?!=)[^\s"'<>]+?(?=[.,;:)\]]{0,3}+(?![^\s"'<>])|[;&,]\w++=\w))"""
)
# The password in a URL such as scheme://user:password@host.
_URL_PASSWORD = r""":(?!=)[^\s/@:"'<>]++(?=@\w)"""
# Any other assigned value, up to its last alphanumeric character, unless it is itself a config key.
_UNQUOTED_CHAR = r"""[^\s"'<>()\[\],;&=:]"""
_ASSIGNED_VALUE = rf"""(?>=>|[=:])[ \t]*+["']?+(?!/|--)(?=\W{{0,3}}\w)(?!{_UNQUOTED_CHAR}++["']?[ \t]*+[=:]){_UNQUOTED_CHAR}*[\w}}]"""
# A long token containing a digit or a lower-to-upper case transition, plus any remaining JWT segments.
_LONG_TOKEN = (
    rf"(?<!{_TOKEN_CHAR})(?={_TOKEN_CHAR}{{16}})(?={_TOKEN_CHAR}*?(?:\d|[a-z][A-Z])){_TOKEN_CHAR}++"
    r"""(?:\.[\w-]{10,}+){0,2}+(?:==?(?![^\s"']))?"""
)
# Fail fast at most positions: a match never starts inside a word or a run of whitespace or dashes.
_MID_TOKEN = r"(?<=\w)\w|(?<=[ \t])[ \t]|(?<=[\w-])--[a-z]"
CANDIDATE_PATTERN = rf"(?!{_MID_TOKEN})(?:{_PRIVATE_KEY}|{_NAMED_SECRET}|{_URL_PASSWORD}|{_ASSIGNED_VALUE}|{_LONG_TOKEN})"

# Words that are common in code, config files and placeholders, but rare in random keys.
DICTIONARY = """
    access account admin and api app auth base build button cache change class client code config
    content context count create data default delete dummy element enter environ error event example
    factory false field file form from get handler here host http image index info input insert item
    key line list load local log main manager message model module name none null number object
    option output page pass password path placeholder product query read redacted replace report
    request required response result sample secret server service session set source state string
    system table test text the time token true type update user value version view word write your
""".split()
# Patterns over the surrounding text and path that indicate a secret, a false positive or example data.
_SECRET_KEYWORD = rf"({_SECRET_NAME}|auth|authorization|bearer)\W*$|://[^\s/:]+:$"
_ASSIGNMENT_CONTEXT = r"""(=\s*|[>"']|\S:|--\S+\s+|(^|\n)\s*\w+:\s+)$"""
_URL_CONTEXT = r"(://|www\.)\S*$|\w\.$"
_NON_SECRET_KEYWORD = r"\b(sha\d*|md5|hash|checksum|commit|digest|etag|uuid|id|revision|integrity)\W{0,6}$"
_EXAMPLE_KEYWORD = r"\b(example|sample|dummy|fake|placeholder)\b(?!\.\w)"
_EXAMPLE_PATH = (
    r"(^|[/_.-])(tests?|fixtures?|examples?|samples?|mocks?|docs?|lock)([/_.-]|$)"
)
_CONFIG_PATH = (
    r"(^|[/_.-])(env|config|settings|secrets?|credentials|deploy|prod)([/_.-]|$)"
)
# Key prefixes used by well-known providers.
_PROVIDER_PREFIX = (
    r"^(A[KS]IA|gh[pousr]_|github_pat_|glpat-|xox[abps]-|[sr]k[-_]|AIza|eyJ|-----BEGIN)"
)
_CONTEXT_CHARS = 48
_FINDING_COLUMNS = ("candidate", "before", "after", "path")


def build_features(
    candidate: Column, before: Column, after: Column, path: Column
) -> dict[str, Column]:
    """Build the classifier's feature columns for a finding. Null inputs are treated as empty strings."""
    candidate, before, after, path = (
        coalesce(c, lit("")) for c in (candidate, before, after, path)
    )
    length = greatest(F.length(candidate), lit(1))
    lowercased, before, path = lower(candidate), lower(before), lower(path)

    def match_rate(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern)) / length

    dictionary_pattern = "|".join(sorted(DICTIONARY, key=len, reverse=True))
    return {
        "length": length,
        "digit_transitions": match_rate(lowercased, r"[a-z](?=\d)|\d(?=[a-z])"),
        "case_transitions": match_rate(candidate, r"[a-z](?=[A-Z])"),
        "symbol_transitions": match_rate(lowercased, r"[a-z\d](?=[^a-z\d])"),
        "vowel_transitions": match_rate(lowercased, r"[aeiou](?=[b-df-hj-np-tv-z])"),
        "repeats": match_rate(candidate, r"(.)(?=\1)"),
        "hex_share": count_chars(lowercased, r"0-9a-f") / length,
        "dictionary_coverage": 1
        - F.length(regexp_replace(lowercased, dictionary_pattern, "")) / length,
        "issuer_prefix": candidate.rlike(_PROVIDER_PREFIX),
        "example_path": path.rlike(_EXAMPLE_PATH),
        "settings_path": path.rlike(_CONFIG_PATH),
        "key_word_before": before.rlike(_SECRET_KEYWORD),
        "setting_before": before.rlike(_ASSIGNMENT_CONTEXT),
        "link_before": before.rlike(_URL_CONTEXT),
        "words_after": after.rlike(r"^,? \p{L}+ \p{L}"),
        "harmless_word_before": before.rlike(_NON_SECRET_KEYWORD),
        "example_word_near": concat_ws(" ", before, lower(after)).rlike(
            _EXAMPLE_KEYWORD
        ),
    }


def _feature_vector(*finding_cols: Column) -> Column:
    return array(
        *(value.cast("double") for value in build_features(*finding_cols).values())
    )


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert a tree's ``toDebugString`` lines to a SQL expression over the feature array ``x``."""
    line = next(lines)
    if leaf := re.match(r"Predict: (\d)", line):
        return leaf[1]
    feature, threshold = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left = _tree_to_sql(lines)
    _ = next(lines)
    right = _tree_to_sql(lines)
    return f"IF(x[{feature}] <= {threshold}D, {left}, {right})"


@dataclass(frozen=True)
class SecretForest:
    """A random forest compiled to SQL that returns the fraction of trees voting "secret" for features ``x``."""

    votes_sql: str

    @classmethod
    def of(cls, model: RandomForestClassificationModel) -> "SecretForest":
        tree_dumps = re.split(r"\n\s*Tree \d+ .*\n", model.toDebugString)[1:]
        tree_exprs = [
            _tree_to_sql(map(str.strip, tree.splitlines())) for tree in tree_dumps
        ]
        return cls(f"({' + '.join(tree_exprs)}) / {len(tree_exprs)}D")

    def score_findings(self, findings: DataFrame) -> DataFrame:
        """Add a ``score`` column to rows of ``candidate``, ``before``, ``after`` and ``path``."""
        features_col = unique_column_name(findings, "features")
        features_df = findings.withColumn(
            features_col, array(_feature_vector(*map(col, _FINDING_COLUMNS)))
        )
        return features_df.withColumn("score", self._scores(features_col)[0]).drop(
            features_col
        )

    def _scores(self, features_col: str) -> Column:
        return expr(f"transform({features_col}, x -> {self.votes_sql})")

    def _scan(self, docs: DataFrame, path_column: str) -> tuple[DataFrame, list[str]]:
        """Add array columns of candidates, surrounding text and scores; return the DataFrame and their names."""
        matches_col, gaps_col, scores_col = (
            unique_column_name(docs, name) for name in ("found", "gaps", "scores")
        )
        text = text_or_empty()
        path = column_or_null(docs, path_column)
        df = docs.withColumn(
            matches_col, regexp_extract_all(text, lit(CANDIDATE_PATTERN), 0)
        )

        def extract_prefix(match: Column) -> Column:
            return regexp_extract(match, _ASSIGNMENT_PREFIX, 0)

        # A match includes its assignment prefix, which belongs to the preceding text rather than the value.
        gaps = zip_with(
            split(text, CANDIDATE_PATTERN),
            matches_col,
            lambda gap, match: concat_ws("", gap, extract_prefix(match)),
        )
        values = transform(
            matches_col,
            lambda match: substr(match, F.length(extract_prefix(match)) + 1),
        )
        df = df.withColumns(
            {gaps_col: when(size(matches_col) > 0, gaps), matches_col: values}
        )

        def featurize(candidate: Column, idx: Column) -> Column:
            before = concat_ws(
                "",
                get(gaps_col, idx - 1),
                get(matches_col, idx - 1),
                get(gaps_col, idx),
            )
            snippets = F.right(before, lit(_CONTEXT_CHARS)), F.left(
                get(gaps_col, idx + 1), lit(_CONTEXT_CHARS)
            )
            return bind_once(
                array(*snippets),
                lambda context: _feature_vector(
                    candidate, context[0], context[1], path
                ),
            )

        df = df.withColumn(scores_col, transform(matches_col, featurize))
        return df.withColumn(scores_col, self._scores(scores_col)), [
            matches_col,
            gaps_col,
            scores_col,
        ]

    def findings(
        self, docs: DataFrame, threshold: float = 0.5, path_column: str = "source"
    ) -> DataFrame:
        """Return one row per candidate: ``doc_id``, ``start``, ``length``, ``preview``, ``score``, ``is_secret``.

        ``start`` is a zero-based code point offset and ``preview`` is the first two characters. Null or
        empty text and empty input produce no rows, duplicate rows are reported once, and a missing path
        is treated as empty.
        """
        scanned_df, (matches_col, gaps_col, scores_col) = self._scan(docs, path_column)
        finding_structs = transform(
            matches_col,
            lambda candidate, idx: struct(
                idx.alias("number"),
                F.length(get(gaps_col, idx)).alias("gap"),
                F.length(candidate).alias("length"),
                F.left(candidate, lit(2)).alias("preview"),
                get(scores_col, idx).alias("score"),
            ),
        )
        version = xxhash64("text", column_or_null(docs, path_column)).alias("version")
        exploded_df = (
            scanned_df.select("doc_id", version, inline_outer(finding_structs))
            .filter("number >= 0")
            .distinct()
        )
        doc_window = Window.partitionBy("doc_id", "version").orderBy("number")
        start = F.sum(col("gap") + col("length")).over(doc_window) - col("length")
        is_secret = (col("score") >= threshold).alias("is_secret")
        return exploded_df.select(
            "doc_id", start.alias("start"), "length", "preview", "score", is_secret
        )

    def redact(
        self, docs: DataFrame, threshold: float = 0.5, path_column: str = "source"
    ) -> DataFrame:
        """Replace each secret in ``text`` with the ``REDACTED`` placeholder.

        All rows and all other characters are preserved. Null text stays null, and empty input yields
        empty output.
        """
        scanned_df, (matches_col, gaps_col, scores_col) = self._scan(docs, path_column)
        masked_values = zip_with(
            matches_col,
            scores_col,
            lambda value, score: when(score < threshold, value).otherwise(REDACTED),
        )
        redacted_text = array_join(
            zip_with(
                gaps_col, masked_values, lambda gap, value: concat_ws("", gap, value)
            ),
            "",
        )
        text = when(size(matches_col) > 0, redacted_text).otherwise(col("text"))
        return scanned_df.withColumn("text", text).drop(
            matches_col, gaps_col, scores_col
        )


def train_secret_forest(
    findings: DataFrame,
    num_trees: int = 25,
    max_depth: int = 8,
    max_labelled: int = 50_000,
) -> SecretForest:
    """Train a random forest on rows of ``candidate``, ``before``, ``after``, ``path`` and a binary ``label``.

    At most ``max_labelled`` distinct rows are used, and rows with a null label are ignored.
    Without labelled rows, no candidate can be ruled out, so all are classified as secrets.
    """
    labelled_df = findings.select(
        *_FINDING_COLUMNS, col("label").cast("double")
    ).filter("label IN (0, 1)")
    sample_df = bounded_sample(
        labelled_df.distinct(), max_labelled, *labelled_df.columns
    )
    features = array_to_vector(_feature_vector(*map(col, _FINDING_COLUMNS)))
    train_df = sample_df.select("label", features.alias("features")).cache()
    try:
        if train_df.isEmpty():
            return SecretForest("1D")
        classifier = RandomForestClassifier(
            numTrees=num_trees, maxDepth=max_depth, featureSubsetStrategy="0.5", seed=0
        )
        return SecretForest.of(classifier.fit(train_df))
    finally:
        train_df.unpersist()
