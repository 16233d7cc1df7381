"""Licence expressions after an ``SPDX-License-Identifier:`` tag, and which of their licences bind a user."""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

TAG = "SPDX-License-Identifier:"

_TAG = re.compile(TAG, re.IGNORECASE)
_NAME = r"[A-Za-z0-9]++(?:[.:-][A-Za-z0-9]++)*+\+?"

# Matches one licence with its surrounding parentheses, optional WITH exception and optional trailing operator.
_OPERAND = re.compile(
    rf"(?P<opened>[ \t(]*+)(?P<name>{_NAME})(?:[ \t]++WITH[ \t]++{_NAME})?(?P<closed>[ \t)]*+)(?P<then>(?:AND|OR)\b)?",
    re.IGNORECASE,
)


class DeclaredLicense(NamedTuple):
    """A licence identifier and its offsets in the text. ``binding`` is false if a user can choose an alternative."""

    identifier: str
    start: int
    end: int
    binding: bool


def parse_declared_licenses(
    text: str, strictness: Callable[[str], int]
) -> Iterator[DeclaredLicense]:
    """Yield the licences of every SPDX expression. The span of each expression's first licence starts at its tag.

    AND takes precedence over OR. An OR resolves to the alternative whose strictest licence is least strict, with ties
    going to the first. Parsing an expression stops at the first invalid token and closes any open parentheses.
    """
    for tag in _TAG.finditer(text):
        operands, pos = [], tag.end()
        while (not operands or operands[-1]["then"]) and (
            operand := _OPERAND.match(text, pos)
        ):
            operands.append(operand)
            pos = operand.end()
        binding_indices = _select_binding_operands(
            operands, [strictness(operand["name"]) for operand in operands]
        )
        for index, operand in enumerate(operands):
            start = operand.start("name") if index else tag.start()
            yield DeclaredLicense(
                operand["name"], start, operand.end("name"), index in binding_indices
            )


def _select_binding_operands(
    operands: list[re.Match], strictness: list[int]
) -> set[int]:
    """Return the indices of the binding operands.

    Each open parenthesis pushes a list of OR alternatives, and each alternative lists the operands joined by AND.
    """
    stack: list[list[list[int]]] = [[[]], [[]]]

    def close_groups(count: int, min_depth: int) -> None:
        for _ in range(min(count, len(stack) - min_depth)):
            alternatives = filter(None, stack.pop())
            least_strict = min(
                alternatives,
                key=lambda indices: max(strictness[index] for index in indices),
                default=[],
            )
            stack[-1][-1] += least_strict

    for index, operand in enumerate(operands):
        stack += [[[]] for _ in range(operand["opened"].count("("))]
        stack[-1][-1].append(index)
        close_groups(operand["closed"].count(")"), min_depth=2)
        if (operand["then"] or "").upper() == "OR":
            stack[-1].append([])
    close_groups(len(stack), min_depth=1)
    return set(stack[0][0])
