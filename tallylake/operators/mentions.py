"""Match a tenant's entity names in its questions using equi-joins on full names."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from tallylake.operators.keyed import skew_safe_join, union_all
from tallylake.session import materialize

# Entity kind -> the array column that holds a question's mentions of that kind.
NAME_LIST_COLUMNS = {
    "product": "product_skus",
    "product_name": "product_names",
    "category": "categories",
    "brand": "brands",
    "region": "regions",
    "country": "countries",
    "warehouse": "warehouse_codes",
}
EXCLUDED_NAMES = "excluded_names"

_ASCII = "".join(map(chr, range(0x21, 0x7F)))
_FULL_WIDTH = "".join(chr(ord(character) + 0xFEE0) for character in _ASCII)
# Scripts written without spaces are tokenized one character at a time.
_UNSPACED_SCRIPTS = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}"
_ALPHANUMERIC_PATTERN = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED_SCRIPTS}]]++"
_WORD_PATTERN = (
    rf"{_ALPHANUMERIC_PATTERN}(?:-{_ALPHANUMERIC_PATTERN})*+|[{_UNSPACED_SCRIPTS}]"
)
_CODE_CHAR_PATTERN = "[a-z0-9-]"
# Caps the broadcast prefix table's rows per name length, regardless of the number of names and tenants.
_NUM_PREFIX_BUCKETS = 4096


def normalize_text(text: Column | str) -> Column:
    """Lowercase text and convert full-width characters to ASCII."""
    return F.lower(F.translate(text, _FULL_WIDTH, _ASCII))


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase words. Internal hyphens are preserved so that a code stays a single token."""
    return F.regexp_extract_all(normalize_text(text), F.lit(_WORD_PATTERN), 0)


def build_vocabulary(*tables: DataFrame) -> DataFrame:
    """Unpivot columns named after entity kinds into distinct (``tenant_id``, ``kind``, ``value``) rows."""
    unpivoted_dfs = (
        df.unpivot(
            "tenant_id",
            [kind for kind in NAME_LIST_COLUMNS if kind in df.columns],
            "kind",
            "value",
        )
        for df in tables
    )
    return union_all(unpivoted_dfs).dropna().distinct()


def match_normalized_names(
    questions: DataFrame, vocabulary: DataFrame, exclusion_text: Column
) -> DataFrame:
    """Add an array of matched names per entity kind to each question, ignoring case, spacing and punctuation.

    Categories also match in the singular, and tokens in the same format as the tenant's codes are treated as codes.
    Names of any kind found in ``exclusion_text`` are listed in ``excluded_names`` instead.
    """
    singular = F.when(F.col("kind") == "category", F.regexp_replace("value", "s$", ""))
    variants = vocabulary.withColumn(
        "name", F.explode(F.array_distinct(F.array("value", singular)))
    ).dropna()
    names = materialize(variants.withColumn("words", words("name")))
    texts = F.explode(
        F.create_map(F.lit(False), "question", F.lit(True), exclusion_text)
    ).alias("is_exception", "text")
    passage = F.struct("question_id", "is_exception").alias("passage")
    tokenized_df = materialize(
        questions.select("*", texts).select(
            passage, "tenant_id", words("text").alias("words")
        )
    )
    kind = F.when(F.col("is_exception"), EXCLUDED_NAMES).otherwise(F.col("kind"))
    mentions = (
        _find_mentions(tokenized_df, names)
        .unionByName(_find_unknown_codes(tokenized_df, names))
        .withColumn("kind", kind)
    )
    matched_df = _with_name_lists(
        questions, mentions, NAME_LIST_COLUMNS | {EXCLUDED_NAMES: EXCLUDED_NAMES}
    )
    return matched_df.withColumns(
        {
            column: F.array_except(column, EXCLUDED_NAMES)
            for column in NAME_LIST_COLUMNS.values()
        }
    )


def match_exact_names(questions: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add an array of exact, case-insensitive name matches per entity kind to each question.

    A match must not be adjacent to an ASCII letter, digit or hyphen.
    """

    def tokenize(column: str) -> Column:
        return F.regexp_extract_all(
            F.lower(column), F.lit(f"(?s){_CODE_CHAR_PATTERN}+|."), 0
        ).alias("words")

    names = materialize(vocabulary.select("*", tokenize("value")))
    tokenized_df = materialize(
        questions.select(
            F.struct("question_id").alias("passage"), "tenant_id", tokenize("question")
        )
    )
    return _with_name_lists(
        questions,
        _find_mentions(
            tokenized_df, names, lambda adjacent: ~adjacent.rlike(_CODE_CHAR_PATTERN)
        ),
        NAME_LIST_COLUMNS,
    )


def _with_name_lists(
    questions: DataFrame, mentions: DataFrame, columns: dict[str, str]
) -> DataFrame:
    value_exprs = {
        column: F.when(F.col("kind") == kind, F.col("value"))
        for kind, column in columns.items()
    }
    name_lists = mentions.groupBy("question_id").agg(
        *(
            F.sort_array(F.collect_set(value)).alias(column)
            for column, value in value_exprs.items()
        )
    )
    empty_array = F.array().cast("array<string>")
    filled_cols = {name: F.coalesce(name, empty_array) for name in value_exprs}
    return questions.join(name_lists, "question_id", "left").withColumns(filled_cols)


def _find_mentions(
    tokenized_df: DataFrame,
    names: DataFrame,
    is_valid_boundary: Callable[[Column], Column] = lambda _: F.lit(True),
) -> DataFrame:
    """Find names whose ``words`` appear as a contiguous token sequence in a question's ``passage``.

    N-grams are generated only at tokens in the same prefix bucket as a name's first token, and only at such names'
    lengths. The join key covers the full name, so names that share a prefix do not fan out to unrelated questions.
    """
    tokens = F.col("words")
    pos = F.col("at")
    length = F.col("length")
    prefixes = names.select(
        _prefix_bucket(F.get(tokens, 0)).alias("opening"),
        F.size(tokens).alias("length"),
    ).distinct()
    exploded_df = tokenized_df.select(
        "*", F.posexplode(tokens).alias("at", "word")
    ).withColumn("opening", _prefix_bucket(F.col("word")))
    adjacent = F.concat_ws("", F.get(tokens, pos - 1), F.get(tokens, pos + length))
    ngrams = (
        exploded_df.join(F.broadcast(prefixes), "opening")
        .filter(is_valid_boundary(adjacent))
        .select(
            "passage",
            "tenant_id",
            _hash_tokens(F.slice(tokens, pos + 1, length)).alias("phrase"),
        )
    )
    name_hashes = names.select(
        "tenant_id", _hash_tokens(tokens).alias("phrase"), "kind", "value"
    )
    return skew_safe_join(ngrams, name_hashes, ["tenant_id", "phrase"], "inner").select(
        "passage.*", "kind", "value"
    )


def _prefix_bucket(token: Column) -> Column:
    """Hash a token into a bucket by its first two characters and length. Codes in the same series share a bucket."""
    return F.pmod(
        F.hash(F.substring(token, 1, 2), F.length(token)), F.lit(_NUM_PREFIX_BUCKETS)
    )


def _hash_tokens(tokens: Column) -> Column:
    return F.md5(F.array_join(tokens, "\0"))


def _find_unknown_codes(tokenized_df: DataFrame, names: DataFrame) -> DataFrame:
    """Find tokens that match the format of the tenant's product or warehouse codes but are not in its vocabulary."""

    def to_pattern(code: Column) -> Column:
        return F.regexp_replace(F.regexp_replace(code, r"\p{L}", "a"), r"\d+", "9")

    codes = names.filter(F.col("kind").isin("product", "warehouse")).withColumn(
        "word", F.lower(F.trim("name"))
    )
    patterns = (
        codes.select("tenant_id", "kind", to_pattern(F.col("word")).alias("shape"))
        .filter("shape LIKE '%a%'")
        .distinct()
    )
    tokens_with_digits = F.filter(
        F.array_distinct("words"), lambda token: token.rlike(r"\d")
    )
    candidates = tokenized_df.select(
        "passage", "tenant_id", F.explode(tokens_with_digits).alias("word")
    )
    unknown_df = skew_safe_join(
        candidates,
        codes.select("tenant_id", "word"),
        ["tenant_id", "word"],
        "left_anti",
    )
    matched_df = skew_safe_join(
        unknown_df.withColumn("shape", to_pattern(F.col("word"))),
        patterns,
        ["tenant_id", "shape"],
        "inner",
    )
    return matched_df.select("passage.*", "kind", F.upper("word").alias("value"))
