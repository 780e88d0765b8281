"""Bin packing on a length histogram, using the configuration linear program (Gilmore and Gomory, 1961).

A configuration specifies how many items of each length share a sequence. The LP minimizes the total amount of
configurations needed to cover the histogram. Time and memory depend on the capacity, not on the number of items.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np

# (length, item count) pairs, longest first.
type Configuration = tuple[tuple[int, int], ...]

# Maximum fraction of a length's remaining demand covered in one step.
_STEP_SIZE = 0.1

# A configuration is eligible if its value is within this fraction of the best value.
_SLACK = 0.05

# A length is inactive while its weight is below this fraction of the maximum weight.
_PAUSE = 0.2

# Stop when at most this fraction of each length's demand remains, or at the step limit. Best fit packs the rest.
_REMAINDER, _MAX_STEPS = 0.02, 300

# Number of lengths sampled when extending a configuration, before falling back to the knapsack's optimal choice.
_MAX_ATTEMPTS = 6


def pack_histogram(demand: np.ndarray) -> list[tuple[Configuration, int]]:
    """Return (configuration, sequence count) pairs that pack exactly `demand[l]` items of every length l > 0.

    The capacity is the last index of `demand`. The result is deterministic.
    """
    remaining = demand.tolist()
    rounded = _round_solution(solve_lp_relaxation(demand), remaining)
    return _pack_best_fit(rounded, remaining)


def solve_lp_relaxation(demand: np.ndarray) -> dict[Configuration, float]:
    """Find fractional configuration amounts that cover nearly all demand, using multiplicative weights.

    Each length's weight starts at 1 and is multiplied by the fraction of its demand left after each step. Its
    price is weight times length. Each step prices all configurations with one knapsack table and selects some of
    the most valuable, which prioritizes the least-covered lengths.
    """
    rng = np.random.default_rng(0)
    lengths = np.arange(len(demand))
    weights = (demand * lengths > 0).astype(float)
    solution = Counter()
    for _ in range(_MAX_STEPS):
        if weights.max() <= _REMAINDER:
            break
        active_weights = weights * (weights >= _PAUSE * weights.max())
        active_demand = active_weights * demand
        seed_lengths, config_ids, item_lengths, copies = _generate_configurations(
            active_weights * lengths, active_demand, rng
        )

        # Size each configuration by its seed length's demand, then rescale by its most oversubscribed length.
        amounts = _STEP_SIZE * active_demand[seed_lengths]
        for _ in range(3):
            requested = np.bincount(
                item_lengths, amounts[config_ids] * copies, len(demand)
            )
            scale = np.full(len(seed_lengths), np.inf)
            np.minimum.at(
                scale,
                config_ids,
                _STEP_SIZE * active_demand[item_lengths] / requested[item_lengths],
            )
            amounts *= scale
        covered = np.bincount(item_lengths, amounts[config_ids] * copies, len(demand))
        weights *= 1 - np.divide(
            covered, active_demand, out=np.zeros(len(demand)), where=covered > 0
        )

        histograms = [defaultdict(int) for _ in seed_lengths]
        for config_id, length, count in zip(
            config_ids.tolist(), item_lengths.tolist(), copies.tolist()
        ):
            histograms[config_id][length] += count
        for histogram, amount in zip(histograms, amounts.tolist()):
            solution[tuple(sorted(histogram.items(), reverse=True))] += amount
    return solution


def solve_knapsack(prices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Solve the unbounded knapsack for each capacity, returning the best value and one length used (0 if none)."""
    best_values = np.zeros(len(prices))
    choices = np.zeros(len(prices), np.int64)
    item_values = np.where(prices > 0, prices, -np.inf)
    item_values[0] = 0
    for capacity in range(1, len(prices)):
        values = item_values[: capacity + 1] + best_values[capacity::-1]
        choices[capacity] = values.argmax()
        best_values[capacity] = values[choices[capacity]]
    return best_values, choices


def _generate_configurations(
    prices: np.ndarray, demand: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, ...]:
    """Generate a near-optimal configuration seeded with each length, where one exists.

    Returns the seed lengths and parallel arrays of configuration id, length and copies. Backtracking through the
    knapsack table is randomized within the slack, since optimal configurations would all use the same few lengths.
    """
    best_values, choices = solve_knapsack(prices)
    capacity = len(prices) - 1
    cumulative_demand = np.cumsum(demand)
    slack = prices + best_values[::-1] - (1 - _SLACK) * best_values[capacity]
    seed_lengths = np.flatnonzero((prices > 0) & (slack >= 0))
    space_per_copy = 8 * np.average(np.arange(len(prices)), weights=demand)

    config_ids = np.arange(len(seed_lengths))
    free_space = capacity - seed_lengths
    slack = slack[seed_lengths]
    rows = [(config_ids, seed_lengths, np.ones_like(seed_lengths))]
    while (can_extend := choices[free_space] > 0).any():
        config_ids = config_ids[can_extend]
        free_space = free_space[can_extend]
        slack = slack[can_extend]
        sampled_lengths = np.searchsorted(
            cumulative_demand,
            cumulative_demand[free_space]
            * (1 - rng.random((_MAX_ATTEMPTS, len(free_space)))),
        )
        candidates = np.vstack([free_space, sampled_lengths, choices[free_space]])
        # Add several copies at once when items are small relative to the free space.
        copies = np.clip(
            free_space // space_per_copy, 1, free_space // candidates
        ).astype(np.int64)
        copies[-1] = 1
        loss = (
            best_values[free_space]
            - copies * prices[candidates]
            - best_values[free_space - copies * candidates]
        )
        is_eligible = (loss <= slack) & (prices[candidates] > 0)
        is_eligible[-1] = True
        selected = is_eligible.argmax(axis=0), np.arange(len(free_space))
        rows.append((config_ids, candidates[selected], copies[selected]))
        free_space = free_space - candidates[selected] * copies[selected]
        slack = slack - loss[selected]
    return seed_lengths, *map(np.concatenate, zip(*rows))


def _round_solution(
    solution: dict[Configuration, float], remaining: list[int]
) -> list[tuple[Configuration, int]]:
    """Round the LP solution to integer sequence counts, subtracting packed items from `remaining` in place.

    Configurations are processed by longest item first, and each fractional remainder carries over to the next.
    """
    rounded, carry = [], 0.5
    for configuration in sorted(solution, reverse=True):
        integer_part, carry = divmod(carry + solution[configuration], 1)
        if integer_part and (
            count := min(
                int(integer_part),
                *(remaining[length] // copies for length, copies in configuration),
            )
        ):
            rounded.append((configuration, count))
            for length, copies in configuration:
                remaining[length] -= count * copies
    return rounded


def _pack_best_fit(
    groups: list[tuple[Configuration, int]], remaining: list[int]
) -> list[tuple[Configuration, int]]:
    """Pack the `remaining` items using best-fit decreasing, processing identical sequences as a group."""
    capacity = len(remaining) - 1
    groups_by_space = {}
    free_spaces = []

    def add_group(configuration: Configuration, count: int) -> None:
        free_space = capacity - sum(length * copies for length, copies in configuration)
        if free_space not in groups_by_space:
            insort(free_spaces, free_space)
        groups_by_space.setdefault(free_space, []).append((configuration, count))

    for group in groups:
        add_group(*group)
    for length in range(capacity, 0, -1):
        while remaining[length]:
            if (index := bisect_left(free_spaces, length)) < len(free_spaces):
                free_space = free_spaces[index]
                configuration, count = groups_by_space[free_space].pop()
                if not groups_by_space[free_space]:
                    del groups_by_space[free_space], free_spaces[index]
            else:
                free_space, configuration, count = (
                    capacity,
                    (),
                    max(remaining[length] // (capacity // length), 1),
                )
            copies = min(free_space // length, remaining[length])
            filled_count = min(count, remaining[length] // copies)
            remaining[length] -= filled_count * copies
            add_group((*configuration, (length, copies)), filled_count)
            if count > filled_count:
                add_group(configuration, count - filled_count)
    return [
        group for free_space in free_spaces for group in groups_by_space[free_space]
    ]
