"""One-to-one matching of weighted pairs."""

from __future__ import annotations


def best_matching(weights: dict[tuple[str, str], float]) -> set[tuple[str, str]]:
    """The pairs with the greatest total weight of which no two share a left or a right side.

    Pairs are added along alternating paths: each step frees some matched pairs
    for others, in the way that gains most, until no step gains anything. Meant
    for names of columns: time grows with the cube of their number.
    """
    matched: dict[str, str] = {}  # right side -> left side
    ordered = sorted(p for p in weights if weights[p] > 0)
    while True:
        # Best gain of reaching a left side, and the pair it was freed from.
        gain = {left: 0.0 for left, _ in ordered if left not in matched.values()}
        came: dict[str, str] = {}
        end, best = None, 1e-12
        for _ in range(len(matched) + 1):
            changed = False
            for left, right in ordered:
                if left not in gain or matched.get(right) == left:
                    continue
                total = gain[left] + weights[left, right]
                owner = matched.get(right)
                if owner is None:
                    if total > best:
                        end, best, came[right] = right, total, left
                elif total - weights[owner, right] > gain.get(owner, float("-inf")) + 1e-12:
                    gain[owner], came[right], changed = total - weights[owner, right], left, True
            if not changed:
                break
        if end is None:
            return {(left, right) for right, left in matched.items()}
        right = end
        while right is not None:
            left = came[right]
            before = next((r for r, owner in matched.items() if owner == left), None)
            matched[right] = left
            if before is not None and before != right:
                del matched[before]
            right = before
