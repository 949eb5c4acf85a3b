"""DuckDB reference queries for the exact results of :mod:`clickgauge.plans.inference`."""

from clickgauge.plans.experiments_sql import VARIANT_DAILY_INCREMENTS
from clickgauge.plans.inputs_sql import MESSAGES, STATE, z_score


def _chi_square_tail_sql(statistic: str, degrees_of_freedom: str) -> str:
    """Build SQL for a chi-square p-value (incomplete gamma series or continued fraction)."""
    x = f"(({statistic}) / 2)"
    a = f"(({degrees_of_freedom}) / 2)"
    return f"""greatest(1e-12, CASE WHEN {x} = 0 THEN 1
        WHEN {x} < {a} + 1 THEN 1 - list_sum(list_transform(range(300),
            lambda n: exp(({a} + n) * ln({x}) - {x} - lgamma({a} + n + 1))))
        ELSE exp({a} * ln({x}) - {x} - lgamma({a})) / ({x} + 1 - {a} - list_reduce(
            range(300, 0, -1)::DOUBLE[],
            lambda rest, n: n * (n - {a}) / ({x} + 2 * n + 1 - {a} - rest), 0::DOUBLE)) END)"""


WINNER_SIGNIFICANCE = f"""
WITH {MESSAGES},
viewed AS (
    SELECT *, row_number() OVER (PARTITION BY seq ORDER BY rate DESC, id) AS place
    FROM entries SEMI JOIN last_judged USING (seq) WHERE views > 0),
scored AS (
    SELECT test_id, a.id AS leader_variant, b.id AS runner_up_variant,
        coalesce({z_score("a.clicks", "a.views", "b.clicks", "b.views")}, 0) AS z_score,
        a.rate > 0 AND a.rate >= b.rate * 1.2::DOUBLE AS rule_winner
    FROM viewed a JOIN viewed b USING (test_id) WHERE a.place = 1 AND b.place = 2)
SELECT * EXCLUDE (rule_winner), p_value < 0.05 AS significant, rule_winner
FROM (SELECT *, {_chi_square_tail_sql("z_score * z_score", "1")} AS p_value FROM scored)"""

SEQUENTIAL_SIGNIFICANCE = f"""
WITH {MESSAGES},
looks AS (
    SELECT seq, test_id, c.id AS control_id, e.id AS variant_id, e.rate - c.rate AS d,
        e.rate * (1 - e.rate) / e.views + c.rate * (1 - c.rate) / c.views AS v
    FROM entries e
    JOIN (FROM entries QUALIFY id = min(id) OVER (PARTITION BY seq)) c USING (seq, test_id)
    WHERE e.id <> c.id AND e.views > 0 AND c.views > 0)
SELECT test_id, control_id, variant_id, count(*) AS looks,
    greatest(1e-12, least(1, min(1 / evidence))) AS p_value,
    min(seq) FILTER (WHERE evidence >= 20) AS stop_seq
FROM (SELECT *, sqrt(v / (v + 1e-4)) * exp(least(700, 1e-4 * d * d / (2 * v * (v + 1e-4))))
          AS evidence
      FROM looks WHERE v > 0)
GROUP BY ALL"""

SAMPLE_RATIO_MISMATCH = f"""
WITH {MESSAGES},
splits AS (
    SELECT test_id, count(*)::INT AS variant_count, sum(views)::BIGINT AS total_views,
        sum((views - even) ^ 2 / even) AS chi_square
    FROM (SELECT *, sum(views) OVER message / count(*) OVER message AS even
          FROM entries SEMI JOIN last_judged USING (seq) WINDOW message AS (PARTITION BY seq))
    GROUP BY ALL HAVING variant_count >= 2 AND total_views > 0)
SELECT *, p_value < 0.001 AS mismatch
FROM (SELECT *, {_chi_square_tail_sql("chi_square", "variant_count - 1")} AS p_value FROM splits)"""


def _build_challengers_cte(snapshots: str) -> str:
    return f"""challengers AS (
        SELECT test_id, s.variant_id, c.variant_id AS control_id, s.clicks AS c1,
            s.impressions AS n1, c.clicks AS c0, c.impressions AS n0
        FROM {snapshots} s
        JOIN (FROM {snapshots} QUALIFY variant_id = min(variant_id) OVER (PARTITION BY test_id)) c
            USING (test_id)
        WHERE s.variant_id <> c.variant_id)"""


VARIANT_LIFT = f"""
WITH {STATE}, {_build_challengers_cte("sound_snapshots")}
SELECT * EXCLUDE (s), ctr / nullif(control_ctr, 0) AS ctr_ratio,
    ctr_ratio * exp(-1.96 * s) AS ratio_low, ctr_ratio * exp(1.96 * s) AS ratio_high,
    coalesce(ratio_low >= 1.2, false) AS clears_threshold
FROM (SELECT test_id, variant_id, control_id, coalesce(c1 / nullif(n1, 0), 0) AS ctr,
          coalesce(c0 / nullif(n0, 0), 0) AS control_ctr,
          CASE WHEN c1 > 0 AND c0 > 0 THEN sqrt(1 / c1 - 1 / n1 + 1 / c0 - 1 / n0) END AS s
      FROM challengers)"""

VARIANT_NOVELTY = f"""
WITH periods AS (
    SELECT test_id, variant_id, control_id, first_day, report_day = first_day AS is_first,
        sum(clicks) AS c, sum(views) AS n
    FROM (SELECT *, min(report_day) OVER (PARTITION BY test_id, variant_id) AS first_day,
              min(variant_id) OVER (PARTITION BY test_id) AS control_id
          FROM ({VARIANT_DAILY_INCREMENTS}))
    GROUP BY ALL),
sound AS (FROM periods WHERE n > 0 AND c BETWEEN 0 AND n),
ratios AS (
    SELECT test_id, v.variant_id, is_first, v.c / v.n / nullif(k.c / k.n, 0) AS ratio,
        v.c AS c1, v.n AS n1, k.c AS c0, k.n AS n0,
        if(min(least(v.c, k.c)) OVER (PARTITION BY test_id, v.variant_id) = 0, 0.5, 0)::DOUBLE AS h
    FROM sound v JOIN sound k USING (test_id, control_id, first_day, is_first)
    WHERE k.variant_id = control_id),
corrected AS (
    SELECT *, (c1 + h) / (n1 + h) / ((c0 + h) / (n0 + h)) AS lead,
        (1 / (c1 + h) - 1 / (n1 + h)) + (1 / (c0 + h) - 1 / (n0 + h)) AS variance
    FROM ratios)
SELECT test_id, variant_id, control_id, a.ratio AS first_day_ratio, b.ratio AS later_ratio,
    if(a.variance + b.variance = 0, 0, ln(a.lead / b.lead) / sqrt(a.variance + b.variance))
        AS z_score,
    coalesce(a.lead > 1 AND z_score >= 1.96, false) AS wears_off
FROM (SELECT DISTINCT test_id, variant_id, control_id FROM periods WHERE variant_id <> control_id)
LEFT JOIN (FROM corrected WHERE is_first) a USING (test_id, variant_id)
LEFT JOIN (FROM corrected WHERE NOT is_first) b USING (test_id, variant_id)"""

FALSE_DISCOVERY_CONTROL = f"""
WITH {STATE}, {_build_challengers_cte("(FROM sound_snapshots WHERE impressions > 0)")},
tested AS (
    SELECT test_id, variant_id, control_id, {_chi_square_tail_sql("z * z", "1")} AS p_value
    FROM (SELECT *, coalesce({z_score("c1", "n1", "c0", "n0")}, 0) AS z FROM challengers))
SELECT * EXCLUDE (m, place), min(p_value * m / place) OVER (ORDER BY place DESC) AS q_value,
    q_value <= 0.05 AS discovered
FROM (SELECT *, count(*) OVER () AS m, row_number() OVER (ORDER BY p_value) AS place FROM tested)"""

VIEWS_NEEDED = f"""
WITH {STATE},
plans AS (
    SELECT test_id, p, 1.2 * p AS q, 7.85 * (p * (1 - p) + q * (1 - q)) / (q - p) ^ 2 AS required
    FROM (SELECT test_id, sum(clicks) / nullif(sum(impressions), 0) AS p
          FROM sound_snapshots GROUP BY test_id HAVING count(*) >= 2)
    JOIN stored_results USING (test_id) WHERE winner_variant IS NULL AND p > 0 AND p <= 0.8)
SELECT test_id, p AS pooled_ctr, required AS required_views, min(impressions) AS least_views,
    sum(greatest(required - impressions, 0)) AS missing_views, least_views >= required AS enough
FROM plans JOIN sound_snapshots USING (test_id) GROUP BY test_id, p, required"""
