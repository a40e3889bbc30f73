"""Naive reference implementation of the conversation repair rules."""

import hashlib
import re
from operator import add

EDIT_COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
ROLES = ("user", "assistant")


def find_violations(messages):
    for i, (role, text) in enumerate(messages):
        non_space_chars = re.findall(r"[^\x20\x09-\x0D]", text)
        is_duplicate = (role, text) in messages[:i]
        yield (
            "blank"
            if not non_space_chars
            else (
                "duplicate"
                if is_duplicate
                else None if non_space_chars[-1] in ".!?" else "truncated"
            )
        )


def find_best_repair(messages, merge=True):
    """Try every edit at every position. With ``merge``, keep only the best partial repair per final role."""

    def extend_repairs(repairs, edits):
        candidates = [
            (cost + edit_cost, audit + edit, output + added)
            for cost, audit, output in repairs
            for edit_cost, edit, added in edits
        ]
        valid = [
            repair
            for repair in candidates
            if re.fullmatch("s?(ua)*u?", encode_roles(repair[2]))
        ]
        by_last_role = {
            encode_roles(repair[2][-1:]): repair
            for repair in sorted(valid, reverse=True)
        }
        return list(by_last_role.values()) if merge else valid

    def encode_roles(output):
        return "".join(role[:1] or "?" for role, _ in output)

    pairs = [[(first, ""), (second, "")] for first in ROLES for second in ROLES]
    insertions = [
        (5 * len(added), "I" * len(added), added)
        for added in ([], *([(role, "")] for role in ROLES), *pairs)
    ]
    repairs = [(0, "", [])]
    for (role, text), violation in zip(messages, find_violations(messages)):
        keep_options = (
            []
            if violation in ("blank", "duplicate")
            else [("K", role), *(("R", new_role) for new_role in ROLES)]
        )
        message_edits = [
            (2, "D", []),
            *(
                (EDIT_COSTS[edit] + 5 * bool(violation), edit, [(new_role, text)])
                for edit, new_role in keep_options
            ),
        ]
        repairs = extend_repairs(
            repairs,
            [
                tuple(map(add, insertion, edit))
                for insertion in insertions
                for edit in message_edits
            ],
        )
    return min(
        repair
        for repair in extend_repairs(repairs, insertions)
        if re.fullmatch("(s?(ua)+)?", encode_roles(repair[2]))
    )


def summarize_conversation(rows):
    """Return the violation counts, repair cost, audit string and digest for one conversation's (turn, role, text) rows."""
    rows = [
        (turn, " " if role is None else role, " " if text is None else text)
        for turn, role, text in rows
    ]
    rows.sort(
        key=lambda row: (
            row[0] is not None,
            row[0] or 0,
            row[1].encode(),
            row[2].encode(),
        )
    )
    messages = [row[1:] for row in rows]
    turns = {turn for turn, *_ in rows} - {None}
    violations, (cost, audit, repaired) = list(
        find_violations(messages)
    ), find_best_repair(messages)
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *map(violations.count, ("blank", "duplicate", "truncated")),
        sum(
            a[:1] + b[:1] not in ("su", "ua", "au")
            for (a, _), (b, _) in zip(messages, messages[1:])
        ),
        cost,
        audit,
        hashlib.sha256(
            "\n".join(f"{role}:{text}" for role, text in repaired).encode()
        ).hexdigest(),
    )
