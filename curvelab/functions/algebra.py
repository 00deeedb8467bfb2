"""Column expressions for the equation tasks: residues mod p, permutations
and ordered lists.

Products are reduced mod p after every multiplication, so every
intermediate value stays below p^2; bigint arithmetic is exact for
p < 3e9.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from curvelab.functions.catalog import MIX_TOKEN, POLYNOMIAL_TOKENS

MAX_MODULUS = 3_000_000_000


def check_modulus(p: int) -> None:
    if not 2 <= p < MAX_MODULUS:
        raise ValueError(f"modulus must be in [2, {MAX_MODULUS})")


def mod(x: Column, p: int) -> Column:
    """x mod p, never negative."""
    return F.pmod(x, F.lit(p).cast("bigint"))


def mulmod(x: Column, y: Column, p: int) -> Column:
    return mod(x * y, p)


def powmod(x: Column, e: int, p: int) -> Column:
    """x^e mod p by square-and-multiply, unrolled at plan time."""
    result: Column = F.lit(1).cast("bigint")
    base = mod(x, p)
    while e > 0:
        if e & 1:
            result = mulmod(result, base, p)
        e >>= 1
        if e:
            base = mulmod(base, base, p)
    return result


def inverse(x: Column, p: int) -> Column:
    """Multiplicative inverse mod a prime p (Fermat), NULL for 0."""
    return F.when(mod(x, p) != 0, powmod(x, p - 2, p))


def binary_answer(op: str, a: Column, b: Column, p: int) -> Column:
    """The answer of ``a op b`` mod p for the residue operator tokens."""

    def sq(v: Column) -> Column:
        return mulmod(v, v, p)

    if op == "+":
        return mod(a + b, p)
    if op == "-":
        return mod(a - b, p)
    if op == "*":
        return mulmod(a, b, p)
    if op == "/":
        return mulmod(a, inverse(b, p), p)
    if op == "**2+":
        return mod(sq(a) + b, p)
    if op == "**3+":
        return mod(mulmod(sq(a), a, p) + b, p)
    polys = {v: k for k, v in POLYNOMIAL_TOKENS.items()}
    if op in polys:
        x, y = a, b
        task = polys[op]
        if task == "quad1":
            return mod(sq(x) + sq(y), p)
        if task == "quad2":
            return mod(sq(x) + sq(y) + mulmod(x, y, p), p)
        if task == "quad3":
            return mod(sq(x) + sq(y) + mulmod(x, y, p) + x, p)
        if task == "cube1":
            return mod(mulmod(sq(x), x, p) + mulmod(x, y, p), p)
        if task == "cube2":
            return mod(mulmod(sq(x), x, p) + mulmod(x, sq(y), p) + y, p)
    if op == "+*":
        return F.when(mod(a, 2) == 0, mod(a + b, p)).otherwise(mulmod(a, b, p))
    if op == "+-":
        return F.when(mod(a, 2) == 0, mod(a + b, p)).otherwise(mod(a - b, p))
    if op == MIX_TOKEN:
        return F.when(mod(b, 2) == 1, mulmod(a, inverse(b, p), p)).otherwise(mod(a - b, p))
    raise ValueError(f"not a residue operator: {op!r}")


# Lists up to this length are decoded with unrolled comparisons; longer
# ones (whose unrolled expressions would grow too large) with array_except.
SHORT_LIST = 4


def k_permutation_of_rank(rank: Column, m: int, k: int) -> Column:
    """The ``rank``-th (0-based, lexicographic) ordered list of k distinct
    values from 0..m-1, as array<int>.

    The rank is written in the mixed radix (m, m-1, ..., m-k+1); digit i
    picks the digit-th smallest value not yet used.
    """
    if not 1 <= k <= m:
        raise ValueError("need 1 <= k <= m")
    weights = [math.perm(m - i - 1, k - i - 1) for i in range(k)]
    r = rank.cast("bigint")
    parts = []
    for i in range(k):
        rem = r if i == 0 else F.pmod(r, F.lit(weights[i - 1]))
        # Ranks beyond 2**53 have no exact double, so the division is integral.
        parts.append(F.call_function("div", rem, F.lit(weights[i])).cast("int"))
    if k <= SHORT_LIST:
        # The d-th smallest unused value: start at d and step past every
        # used value at or below it, taking used values in ascending order.
        chosen: list[Column] = []
        for d in parts:
            v = d
            if chosen:
                used = F.array_sort(F.array(*chosen))
                for j in range(len(chosen)):
                    v = v + F.when(F.element_at(used, j + 1) <= v, 1).otherwise(0)
            chosen.append(v)
        return F.array(*chosen)
    values = F.sequence(F.lit(0), F.lit(m - 1))
    return F.aggregate(
        F.array(*parts),
        F.array().cast("array<int>"),
        lambda acc, d: F.concat(
            acc, F.array(F.element_at(F.array_except(values, acc), d + 1))
        ),
    )


def permutation_text(perm: Column) -> Column:
    """A permutation of 0..n-1 (n <= 10) as a digit string such as '01234'."""
    return F.array_join(F.transform(perm, lambda v: v.cast("string")), "")


def permutation_of_text(text: Column) -> Column:
    """Digit string -> array<int>."""
    return F.transform(F.split(text, ""), lambda c: c.cast("int"))


def compose(a: Column, b: Column) -> Column:
    """c[i] = b[a[i]]."""
    return F.transform(a, lambda v: F.element_at(b, v + 1))


def conjugate(a: Column, b: Column) -> Column:
    """c[i] = a^-1[b[a[i]]]."""
    return F.transform(
        a, lambda v: (F.array_position(a, F.element_at(b, v + 1)) - 1).cast("int")
    )


def aba(a: Column, b: Column) -> Column:
    """c[i] = a[b[a[i]]]."""
    return F.transform(a, lambda v: F.element_at(a, F.element_at(b, v + 1) + 1))


PERMUTATION_OPS = {"s5": compose, "s5conj": conjugate, "s5aba": aba}


def list_answer(op: str, values: Column) -> Column:
    if op == "sort":
        return F.array_sort(values)
    if op == "reverse":
        return F.reverse(values)
    if op == "copy":
        return values
    raise ValueError(f"not a list operator: {op!r}")
