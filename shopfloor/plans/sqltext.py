"""SQL building blocks for the reference statements beside the queries.

The statements run in DuckDB over views named ``job_records``, ``job_events``
and ``job_export_lines`` and state each query's result independently of the
Spark code.
"""

from __future__ import annotations


def half_even(num: str, den: str) -> str:
    """Integer nearest to ``num / den`` (both integral), ties to even; null if ``den`` is 0."""
    a = f"abs(({num})::HUGEINT)"
    b = f"abs(({den})::HUGEINT)"
    q = f"({a} // {b})"
    r = f"({a} % {b})"
    up = f"CASE WHEN 2 * {r} > {b} OR (2 * {r} = {b} AND {q} % 2 = 1) THEN 1 ELSE 0 END"
    return (
        f"(CASE WHEN ({den}) = 0 THEN NULL ELSE "
        f"sign(({num})::HUGEINT) * sign(({den})::HUGEINT) * ({q} + {up}) END)"
    )


def rounded_ratio(num: str, den: str, places: int) -> str:
    """``num / den`` rounded half-to-even to ``places`` decimals, as a double."""
    return f"(({half_even(f'({num}) * {10**places}', den)})::DOUBLE / {10**places}e0)"


def _clean(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


_BANDS = (
    "CASE WHEN {s} > 0 AND {s} <= 50 THEN 1 WHEN {s} > 50 AND {s} <= 65 THEN 2 "
    "WHEN {s} > 65 AND {s} <= 80 THEN 3 WHEN {s} > 80 AND {s} <= 100 THEN 4 END"
)

BAND_LABELS = (
    "CASE segment_order WHEN 1 THEN 'Critical (<50)' WHEN 2 THEN 'Low (50–65)' "
    "WHEN 3 THEN 'Moderate (65–80)' WHEN 4 THEN 'High (>80)' END"
)


def measures_from(table: str) -> str:
    """SELECT adding the per-job measures to every row of ``table``."""
    score = _clean("efficiency_score")
    return f"""
SELECT *,
  (epoch_us(scheduled_end) - epoch_us(scheduled_start)) / 3.6e9 AS sched_duration_hrs,
  (epoch_us(actual_end) - epoch_us(actual_start)) / 3.6e9 AS actual_duration_hrs,
  epoch_us(actual_end) - epoch_us(scheduled_start) AS lead_time_us,
  (epoch_us(actual_end) - epoch_us(scheduled_start)) / 3.6e9 AS lead_time_hrs,
  coalesce(actual_end <= scheduled_end, false) AS on_time,
  {half_even('actual_qty * 10000', 'machine_capacity')}::BIGINT AS capacity_util_cents,
  {half_even('actual_qty * 10000', 'machine_capacity')}::DOUBLE / 1e2 AS capacity_util_pct,
  {half_even('workers_assigned * 10000', 'max_workers')}::BIGINT AS resource_util_cents,
  {half_even('workers_assigned * 10000', 'max_workers')}::DOUBLE / 1e2 AS resource_util_pct,
  strftime(scheduled_start, '%Y-%m') AS month,
  CAST(weekofyear(scheduled_start) AS INTEGER) AS iso_week,
  CAST(isoyear(scheduled_start) AS INTEGER) AS iso_year,
  {score} AS score,
  {_clean('delay_hours')} AS delay,
  CAST({_BANDS.format(s=score)} AS INTEGER) AS segment_order
FROM {table}"""


JOBS = f"WITH jobs0 AS ({measures_from('job_records')}), jobs AS (SELECT *, {BAND_LABELS} AS eff_segment FROM jobs0)\n"
