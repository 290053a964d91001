"""Column expressions for tokenization, hashing and reproducible randomness."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
PERMUTATION_ROUNDS = 64


def coalesce_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def sanitize_utf8_text() -> Column:
    """Replace invalid UTF-8 bytes in the ``text`` column with U+FFFD for Arrow compatibility."""
    return F.make_valid_utf8("text").alias("text")


def words(text: Column | str) -> Column:
    return F.regexp_extract_all(coalesce_empty(text), F.lit(WORD_PATTERN), 0)


def hash_text(text: Column | str) -> Column:
    """Return a 16-byte MD5 digest to use in place of the text in shuffles and joins."""
    return F.unhex(F.md5(coalesce_empty(text)))


def hash_columns(*columns: str) -> Column:
    """Hash several columns into a non-null digest that distinguishes null from any other value."""
    column_hashes = (
        F.coalesce(F.md5(F.col(name).cast("string")), F.lit("-")) for name in columns
    )
    return hash_text(F.concat(*column_hashes))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if array lambdas use it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def uniform(hash_col: Column | str) -> Column:
    """A 64-bit hash as a number strictly between 0 and 1."""
    return (F.shiftrightunsigned(hash_col, 12) + 0.5) / 2**52


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of ``0 .. size - 1`` seeded by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012). Each round pairs up the indices
    and swaps some pairs, giving a bijection for any size without a sort or a lookup table.
    """

    def shuffle(params: Column) -> Column:
        def swap(position: Column, round_num: Column) -> Column:
            partner = F.pmod(
                F.pmod(F.xxhash64(params.key, round_num), params.size) - position,
                params.size,
            )
            should_swap = (
                F.xxhash64(params.key, round_num, F.greatest(position, partner)) < 0
            )
            return F.when(should_swap, partner).otherwise(position)

        rounds = F.sequence(F.lit(1), F.lit(PERMUTATION_ROUNDS))
        return F.aggregate(rounds, index.cast("long"), swap)

    return evaluate_once(F.struct(size.alias("size"), key.alias("key")), shuffle)
