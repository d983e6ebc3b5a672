"""Statistical tests of whether a string was drawn uniformly at random from its encoding's alphabet.

Each test returns a p-value: near 0 for words, paths and counters, and spread over [0, 1] for random keys.
"""

import math
import statistics
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

# The character classes of each encoding, from the smallest alphabet to the largest.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "upper_hex": (digits, "ABCDEF"),
    "base32": (ascii_uppercase, "234567"),
    "base36": (digits, ascii_lowercase),
    "upper_base36": (digits, ascii_uppercase),
    "base62": (ascii_uppercase, ascii_lowercase, digits),
    "base64": (ascii_uppercase, ascii_lowercase, digits + "+/"),
    "base64url": (ascii_uppercase, ascii_lowercase, digits + "-_"),
}
MIN_P_VALUE = 1e-30


def infer_encoding(text: str) -> str | None:
    """Return the smallest encoding that covers ``text``, or None if none does or it uses only one character class."""
    unique_chars = set(text)
    for name, char_classes in ENCODINGS.items():
        if unique_chars <= set("".join(char_classes)):
            return (
                None
                if any(unique_chars <= set(char_class) for char_class in char_classes)
                else name
            )
    return None


def _normal_tail(z_score: float) -> float:
    return math.erfc(z_score / math.sqrt(2)) / 2


def _chi_squared_tail(statistic: float, dof: float) -> float:
    """Approximate the chi-squared survival function with the Wilson-Hilferty cube-root transformation."""
    variance = 2 / (9 * dof)
    return _normal_tail(
        (math.cbrt(statistic / dof) - 1 + variance) / math.sqrt(variance)
    )


def symbol_uniformity_test(symbols: Sequence[int], alphabet_size: int) -> float:
    """Chi-squared test that all symbols are equally likely.

    Keys have few observations per symbol, so the usual null distribution is too narrow. The statistic is linear
    in the number of colliding pairs, so this uses a chi-squared matched to that count's first three moments.
    """
    collision_prob = 1 / alphabet_size
    num_pairs = math.comb(len(symbols), 2)
    variance = num_pairs * collision_prob * (1 - collision_prob)
    third_moment = variance * (1 - 2 * collision_prob) + 6 * math.comb(
        len(symbols), 3
    ) * collision_prob**2 * (1 - collision_prob)
    dof = 8 * variance**3 / third_moment**2
    excess_collisions = (
        sum(math.comb(count, 2) for count in Counter(symbols).values())
        - num_pairs * collision_prob
    )
    return _chi_squared_tail(
        dof + excess_collisions * math.sqrt(2 * dof / variance), dof
    )


def class_uniformity_test(
    class_ids: Sequence[int], class_sizes: Sequence[int]
) -> float:
    """Chi-squared test that digits, uppercase and lowercase letters occur in proportion to their class sizes."""
    observed = Counter(class_ids)
    expected_per_symbol = len(class_ids) / sum(class_sizes)
    statistic = sum(
        (observed[i] - size * expected_per_symbol) ** 2 / (size * expected_per_symbol)
        for i, size in enumerate(class_sizes)
    )
    return _chi_squared_tail(statistic, len(class_sizes) - 1)


def runs_test(class_ids: Sequence[int]) -> float:
    """Two-sided runs test that the character class changes as often as in a random permutation."""
    length = len(class_ids)
    counts = Counter(class_ids).values()
    sum_squares = sum(count**2 for count in counts)
    sum_cubes = sum(count**3 for count in counts)
    variance = (
        sum_squares * (sum_squares + length * (length + 1))
        - 2 * length * sum_cubes
        - length**3
    )
    variance /= length**2 * (length - 1)
    excess_runs = sum(left != right for left, right in pairwise(class_ids)) - (
        length - sum_squares / length
    )
    return (
        2 * _normal_tail(abs(excess_runs) / math.sqrt(variance))
        if variance > 0
        else 0.0
    )


def serial_correlation_test(symbols: Sequence[int]) -> float:
    """Two-sided test for lag-1 autocorrelation in the symbols' alphabet indices."""
    mean = statistics.fmean(symbols)
    centred = [symbol - mean for symbol in symbols]
    sum_squares = math.sumprod(centred, centred)
    if not sum_squares:
        return 0.0
    correlation = math.sumprod(centred[1:], centred[:-1]) / sum_squares
    return 2 * _normal_tail(
        abs(correlation + 1 / len(symbols)) * math.sqrt(len(symbols) + 2)
    )


def randomness_p_value(text: str, encoding: str) -> float:
    """Combine the p-values of the four tests using Fisher's method."""
    char_classes = ENCODINGS[encoding]
    alphabet = "".join(char_classes)
    symbol_to_class = [
        class_id for class_id, char_class in enumerate(char_classes) for _ in char_class
    ]
    symbols = [alphabet.index(character) for character in text]
    class_ids = [symbol_to_class[symbol] for symbol in symbols]
    p_values = [
        symbol_uniformity_test(symbols, len(alphabet)),
        class_uniformity_test(
            class_ids, [len(char_class) for char_class in char_classes]
        ),
        runs_test(class_ids),
        serial_correlation_test(symbols),
    ]
    neg_log_p = -sum(math.log(max(p_value, MIN_P_VALUE)) for p_value in p_values)
    combined = math.exp(-neg_log_p) * sum(
        neg_log_p**k / math.factorial(k) for k in range(len(p_values))
    )
    return min(max(combined, MIN_P_VALUE), 1.0)
