"""Pure Python reference implementations of deduplication and merge, favouring clarity over speed."""

from __future__ import annotations

from collections.abc import Sequence

from starkeep.operators.merge import MergeRule


def get_latest_records(rows: Sequence[dict], key: Sequence[str]) -> list[dict]:
    """Return the last row for each key, ordering by all columns with nulls first."""
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row.values()]
    )
    return list({tuple(row[name] for name in key): row for row in sorted_rows}.values())


def keys_match(old: dict, new: dict, rule: MergeRule) -> bool:
    return all(
        old[c] == new[c] and (rule.null_safe or old[c] is not None) for c in rule.key
    )


def changed(old: dict, new: dict, rule: MergeRule) -> bool:
    pairs = [(old[name], new[name]) for name in rule.compared]
    return any(a != b and (rule.null_safe or None not in (a, b)) for a, b in pairs)


def merge(
    target: Sequence[dict], source: Sequence[dict], rule: MergeRule
) -> list[tuple]:
    """Upsert source into target and return a (row, action) pair for each resulting row."""
    source = get_latest_records(source, rule.key) if rule.dedupe else source
    result = [
        (new, "insert")
        for new in source
        if not any(keys_match(old, new, rule) for old in target)
    ]
    for old in target:
        matches = [new for new in source if keys_match(old, new, rule)]
        if not matches:
            result.append((old, "keep"))
        elif changed(old, *matches, rule):
            result.append((*matches, "update"))
        else:
            result.append((old, "noop"))
    return result
