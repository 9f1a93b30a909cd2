"""SQL templates for floating-point arithmetic."""


def double_literal(value: float) -> str:
    """Return a DOUBLE literal. A bare ``0.5`` would parse as DECIMAL and coerce integer columns to DECIMAL."""
    return f"{float(value)!r}D"


def round_half_up(value: str, decimals: int = 6) -> str:
    """Return SQL that rounds ``value`` half up, avoiding the per-row BigDecimal allocation of Spark's ``round``."""
    return f"(floor(({value}) * 1e{decimals} + 0.5D) / 1e{decimals})"


def stable_sum(value: str) -> str:
    """Return SQL that sums values near 1 independently of row order and partitioning.

    High and low bits are summed separately, so neither partial sum has rounding error. Groups with equal
    values therefore tie exactly, and rankings based on the sums are deterministic.
    """
    high_bits = f"rint(({value}) * 1048576D) / 1048576D"
    return f"(sum({high_bits}) + sum(({value}) - {high_bits}))"


def dot_product(left: str, right: str) -> str:
    """Return SQL for the dot product of two arrays of doubles."""
    return f"aggregate(zip_with({left}, {right}, (l, r) -> l * r), 0D, (total, term) -> total + term)"


def vector_sum(vector: str, dim: int) -> str:
    """Return a SQL aggregate that sums length-``dim`` arrays element-wise. ``vector`` may be weighted: "w * v"."""
    return f"array({', '.join(f'sum({vector}[{i}])' for i in range(dim))})"


def uniform_noise(seed: int, key: str, dim: int, scale: float = 1.0) -> str:
    """Return SQL for an array of ``dim`` uniform values in ``[-scale, scale]``, deterministic per seed and key."""
    return f"transform(sequence(0, {dim - 1}), place -> xxhash64({seed}L, {key}, place) * {double_literal(scale / 2**63)})"
