"""The cheapest edits that make a conversation's turns alternate, found by branch and bound.

A legal conversation is empty, or an optional system turn followed by exchanges of a user and
an assistant turn. Edits in order, each an initial: ``K`` keeps a turn, ``R`` gives it the role
that fits, ``D`` deletes it and ``I`` inserts an empty turn of the role that fits.

The search goes depth first from an explicit stack and tries edits in alphabetical order, so
it meets audits (the edits in a row) in alphabetical order too: of equally cheap ones the first
stays. It leaves a branch when

* the branch's cost and the lower bound of what remains exceed the incumbent's cost, or
* the same turn was reached in the same state before, at no higher cost.

The bounds are exact but for the end: they let a conversation stop after any turn. That can
only be wrong by two insertions, so each turn is entered a few times at most, however long
the conversation is.
"""

from __future__ import annotations

from array import array
from functools import lru_cache

KEEP_TRUNCATED, REROLE, DELETE, INSERT = 3, 3, 4, 3

SYSTEM, USER, ASSISTANT, OTHER = range(4)  # roles, and what the conversation ends with so far
EMPTY = OTHER  # nothing before the next turn
FINE, BLANK, DUPLICATE, TRUNCATED = range(4)  # a turn's first fault; a kind is 4 * fault + role

_NEVER = 1 << 60
_FITTING = {EMPTY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_MAY_FOLLOW = {(EMPTY, SYSTEM), (EMPTY, USER), (SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}


def _edits_of_a_turn() -> list[list[list[tuple[str, int, int]]]]:
    """Per kind and state: the edits that use up the turn, as ``(edit, cost, new state)``."""
    table = []
    for kind in range(16):
        fault, role = divmod(kind, 4)
        extra = KEEP_TRUNCATED if fault == TRUNCATED else 0
        by_state = []
        for state in range(4):
            edits = [("D", DELETE, state)]
            if fault not in (BLANK, DUPLICATE):
                if role != OTHER and (state, role) in _MAY_FOLLOW:
                    edits.append(("K", extra, role))
                edits.append(("R", REROLE + extra, _FITTING[state]))
            by_state.append(edits)
        table.append(by_state)
    return table


_EDITS = _edits_of_a_turn()


def _lower_bounds(kinds: bytes) -> array:
    """At ``4 * turn + state``: the least cost of all turns from there on if any end were legal."""
    bounds = array("q", bytes(32 * (len(kinds) + 1)))
    for i in range(len(kinds) - 1, -1, -1):
        after = bounds[4 * i + 4 : 4 * i + 8]
        direct = [min(cost + after[new] for _, cost, new in edits) for edits in _EDITS[kinds[i]]]
        for state in range(4):
            bounds[4 * i + state] = min(direct[state], INSERT + direct[_FITTING[state]])
    return bounds


def search(kinds: bytes) -> tuple[int, str]:
    """The least cost, and the alphabetically first of the audits that reach it."""
    n = len(kinds)
    bounds = _lower_bounds(kinds)
    reached = array("q", [_NEVER]) * (4 * n + 4)
    # Finishing the relaxed optimum takes two insertions at most.
    limit = bounds[EMPTY] + 2 * INSERT
    incumbent = (0, "")
    path = bytearray()
    stack = [(0, EMPTY, 0, 0, 0)]  # turn, state, cost, length of the path before the edit, edit
    while stack:
        turn, state, cost, length, edit = stack.pop()
        node = 4 * turn + state
        if cost + bounds[node] > limit or cost >= reached[node]:
            continue
        reached[node] = cost
        if edit:
            path[length:] = (edit,)
            length += 1
        if turn == n and state in (EMPTY, ASSISTANT):
            incumbent = (cost, path[:length].decode())
            limit = cost - 1  # a later audit must be cheaper
            continue
        insert = (turn, _FITTING[state], cost + INSERT, length, 73)
        if turn == n:
            stack.append(insert)
            continue
        delete, *others = _EDITS[kinds[turn]][state]
        for name, price, new in reversed(others):
            stack.append((turn + 1, new, cost + price, length, ord(name)))
        stack.append(insert)
        stack.append((turn + 1, delete[2], cost + delete[1], length, 68))
    return incumbent


_remembered = lru_cache(1 << 14)(search)


def cheapest_edits(kinds: bytes) -> tuple[int, str]:
    """``search``, which short conversations of the same shape share."""
    return _remembered(kinds) if len(kinds) <= 64 else search(kinds)
