"""The equation tasks: operator tokens, dataset names and the vocabulary."""

from __future__ import annotations

import itertools

from pyspark.sql import Column
from pyspark.sql import functions as F

EOS = "<|eos|>"
EQ = "="

# Operator token -> dataset name, for the twenty equation tasks (the
# multiplication file name is spelt correctly here; the old misspelling
# "muliplication" is accepted where file names are read).
OPERATORS = {
    "+": "addition",
    "-": "subtraction",
    "*": "multiplication",
    "/": "division",
    "**2+": "squarepoly",
    "**3+": "cubepoly",
    "x**2+y**2_mod_97": "quad1",
    "x**2+y**2+x*y_mod_97": "quad2",
    "x**2+y**2+x*y+x_mod_97": "quad3",
    "x**3+x*y_mod_97": "cube1",
    "x**3+x*y**2+y_mod_97": "cube2",
    "(x._value//y)if(y._value%2==1)else(x-y)_mod_97": "mix1",
    "s5": "s5",
    "s5conj": "s5conj",
    "s5aba": "s5aba",
    "+*": "even-addition_odd-multiplication",
    "+-": "even-addition_odd-subtraction",
    "sort": "sort",
    "reverse": "reverse",
    "copy": "copy",
}

MISSPELT_NAMES = {"muliplication": "multiplication"}

# Polynomial task name -> operator token.
POLYNOMIAL_TOKENS = {
    "quad1": "x**2+y**2_mod_97",
    "quad2": "x**2+y**2+x*y_mod_97",
    "quad3": "x**2+y**2+x*y+x_mod_97",
    "cube1": "x**3+x*y_mod_97",
    "cube2": "x**3+x*y**2+y_mod_97",
}
MIX_TOKEN = "(x._value//y)if(y._value%2==1)else(x-y)_mod_97"
MODULAR_TOKENS = ["+", "-", "*"]
POWER_TOKENS = ["**2+", "**3+"]
PARITY_TOKENS = ["+*", "+-"]
LIST_TOKENS = ["sort", "reverse", "copy"]


def vocabulary_tokens(p: int = 97, degree: int = 5) -> list[str]:
    """Tokens in id order: EOS, '=', operators by code point, the residues
    0..p-1, then the permutations of 0..degree-1 in lexicographic order."""
    perms = ["".join(map(str, q)) for q in itertools.permutations(range(degree))]
    return [EOS, EQ, *sorted(OPERATORS), *[str(i) for i in range(p)], *perms]


def operator_names() -> Column:
    """A map literal operator token -> dataset name."""
    return F.create_map(*[F.lit(x) for kv in OPERATORS.items() for x in kv])
