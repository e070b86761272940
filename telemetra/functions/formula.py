"""Unit formulas stored as text: arithmetic over ``pv``, the value in the default unit.

A formula may use only ``pv``, decimal numbers, ``+ - * /``, spaces and
parentheses.  It is ordinary arithmetic on doubles; dividing by zero gives NULL.
"""

from __future__ import annotations

import ast
import operator
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_ALLOWED = re.compile(r"[pv0-9. ()+\-*/]+")
_NUMBER = re.compile(r"[0-9]+\.?[0-9]*|\.[0-9]+")
_OPERATORS = {ast.Add: operator.add, ast.Sub: operator.sub, ast.Mult: operator.mul, ast.Div: F.try_divide}
_SIGNS = (ast.UAdd, ast.USub)


def _parsed(text: str) -> ast.expr | None:
    """Syntax tree of a formula, or None if ``text`` is none."""
    if not _ALLOWED.fullmatch(text):
        return None
    try:
        tree = ast.parse(_NUMBER.sub(lambda n: f" {float(n[0])!r} ", text).strip(), mode="eval").body
    except SyntaxError:
        return None
    for node in ast.walk(tree):
        known = isinstance(node, (ast.BinOp, ast.UnaryOp, ast.Constant, ast.Load, *_OPERATORS, *_SIGNS))
        if not known and not (isinstance(node, ast.Name) and node.id == "pv"):
            return None
    return tree


def is_safe_formula(text: str) -> bool:
    """Whether ``text`` is a well-formed formula."""
    return _parsed(text) is not None


def formula_ok(expression: Column, formulas: list[str]) -> Column:
    """True when ``expression``, one of the catalog's distinct ``formulas``, is NULL or well formed."""
    return expression.isNull() | expression.isin([text for text in formulas if is_safe_formula(text)])


def _compiled(node: ast.expr, pv: Column) -> Column:
    if isinstance(node, ast.BinOp):
        return _OPERATORS[type(node.op)](_compiled(node.left, pv), _compiled(node.right, pv))
    if isinstance(node, ast.UnaryOp):
        value = _compiled(node.operand, pv)
        return -value if isinstance(node.op, ast.USub) else value
    return F.lit(float(node.value)) if isinstance(node, ast.Constant) else pv


def evaluate(expression: Column, formulas: list[str], pv: str = "pv") -> Column:
    """Value of the row's formula with ``pv`` bound to column ``pv``.

    ``formulas`` is the catalog's distinct formula list; each becomes an
    expression of its own, so the whole evaluation stays in generated code.
    """
    branches = [F.lit(None).cast("double")]
    for text in formulas:
        tree = _parsed(text)
        if tree is None:
            raise ValueError(f"not a unit formula: {text!r}")
        branches.append(F.when(expression == F.lit(text), _compiled(tree, F.col(pv).cast("double"))))
    return F.coalesce(*branches)
