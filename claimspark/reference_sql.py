"""Reference SQL (DuckDB dialect) stating what some queries return.

Each statement is written independently of the Spark plan, over views named
after the tables, and serves as a test of the query of the same name.
Ethiopian periods use the same day arithmetic as the library:
k = days since 1970-01-01 + 716732, r = k mod 1461, year = 4 (k div 1461) +
r div 365 - r div 1460, month = (r mod 365 + 365 (r div 1460)) div 30 + 1.
"""

_ETH = """
  4 * ((CAST({d} AS DATE) - DATE '1970-01-01' + 716732) // 1461)
    + ((CAST({d} AS DATE) - DATE '1970-01-01' + 716732) % 1461) // 365
    - ((CAST({d} AS DATE) - DATE '1970-01-01' + 716732) % 1461) // 1460
"""
_ETH_MONTH = """
  ((((CAST({d} AS DATE) - DATE '1970-01-01' + 716732) % 1461) % 365
    + 365 * (((CAST({d} AS DATE) - DATE '1970-01-01' + 716732) % 1461) // 1460)) // 30) + 1
"""


def _eth(d: str) -> tuple[str, str]:
    return _ETH.format(d=d), _ETH_MONTH.format(d=d)


Y, M = _eth("c.validity_from")

CURRENT_LINES = "(SELECT DISTINCT ON (line_id) * FROM claim_lines WHERE validity_to IS NULL)"

QUERIES: dict[str, str] = {
    "with_ethiopian_period": f"""
SELECT claim_id, {Y} AS eth_year, {M} AS eth_month FROM claims c WHERE validity_to IS NULL""",

    "claim_value_by_outcome": f"""
SELECT f.district_id AS location_id, f.level, {Y} AS eth_year, {M} AS eth_month,
  count(*) FILTER (WHERE c.status = 8 AND c.remunerated IS NOT NULL) AS paid_count,
  coalesce(sum(c.remunerated) FILTER (WHERE c.status = 8 AND c.remunerated IS NOT NULL), 0) AS paid_amount,
  count(*) FILTER (WHERE c.status = 16 AND c.remunerated IS NULL) AS outstanding_count,
  coalesce(sum(c.approved) FILTER (WHERE c.status = 16 AND c.remunerated IS NULL), 0) AS outstanding_amount,
  count(*) FILTER (WHERE c.status = 1) AS rejected_count,
  coalesce(sum(c.claimed) FILTER (WHERE c.status = 1), 0) AS rejected_amount
FROM claims c JOIN facilities f ON f.facility_id = c.facility_id AND f.validity_to IS NULL
WHERE c.validity_to IS NULL
GROUP BY ALL""",

    "facility_visits": """
SELECT f.district_id AS location_id, f.district_name AS location_name, count(*) AS visits
FROM claims c JOIN facilities f ON f.facility_id = c.facility_id AND f.validity_to IS NULL
WHERE c.validity_to IS NULL AND c.status IN (2, 4, 8)
GROUP BY ALL""",

    "contracted_facilities": """
SELECT district_id, min(district_name) AS district_name, count(DISTINCT facility_id) AS facilities
FROM facilities WHERE validity_to IS NULL AND contract_end_date >= DATE '2025-01-01'
GROUP BY district_id""",

    "referred_patients": f"""
SELECT f.district_id AS location_id, {Y} AS eth_year, {M} AS eth_month,
  count(DISTINCT c.member_id) AS patients,
  count(DISTINCT c.member_id) FILTER (WHERE c.refer_from_id IS NOT NULL) AS referred,
  round(CAST(count(DISTINCT c.member_id) FILTER (WHERE c.refer_from_id IS NOT NULL) AS DECIMAL(20, 6)) * 100
        / count(DISTINCT c.member_id), 2) AS pct
FROM claims c JOIN facilities f ON f.facility_id = c.facility_id AND f.validity_to IS NULL
WHERE c.validity_to IS NULL AND c.date_to IS NOT NULL
GROUP BY ALL""",

    "medicines_per_encounter": f"""
WITH drug_lines AS (
  SELECT l.claim_id, count(*) AS n FROM {CURRENT_LINES} l
  JOIN billables b ON b.catalog_id = l.catalog_id AND b.validity_to IS NULL
  WHERE l.kind = 'item' AND b.kind = 'item' AND b.type = 'D' GROUP BY l.claim_id)
SELECT f.district_id AS location_id, f.district_name AS location_name, {Y} AS eth_year, {M} AS eth_month,
  count(*) AS encounters, sum(d.n) AS medicines,
  round(CAST(sum(d.n) AS DECIMAL(20, 6)) / count(*), 2) AS avg_medicines
FROM claims c JOIN drug_lines d ON d.claim_id = c.claim_id
JOIN facilities f ON f.facility_id = c.facility_id AND f.validity_to IS NULL
WHERE c.validity_to IS NULL
GROUP BY ALL""",

    "claimed_totals": """
SELECT c.claim_id, round(coalesce(sum(l.price_asked * l.qty_provided), 0), 2) AS claimed
FROM claims c LEFT JOIN (SELECT DISTINCT ON (line_id) * FROM claim_lines WHERE legacy_id IS NULL) l
  ON l.claim_id = c.claim_id
WHERE c.validity_to IS NULL GROUP BY c.claim_id""",

    "line_amounts": f"""
SELECT line_id, claim_id,
  round(coalesce(price_approved, price_adjusted, price_asked, 0) * coalesce(qty_approved, qty_provided, 0), 2)
    AS approved,
  round(qty_provided * coalesce(price_adjusted, price_asked, 0), 2) AS adjusted,
  round(coalesce(price_valuated, 0), 2) AS valuated
FROM {CURRENT_LINES}""",

    "attachment_counts": """
SELECT c.claim_id, count(a.attachment_id) AS all_rows, count(a.attachment_id) FILTER (WHERE a.validity_to IS NULL)
  AS current
FROM claims c LEFT JOIN claim_attachments a ON a.claim_id = c.claim_id
WHERE c.validity_to IS NULL GROUP BY c.claim_id""",

    "status_counts": """
SELECT s.status, count(c.claim_id) AS claims
FROM (SELECT DISTINCT unnest([2, 4, 16, 16, 99]) AS status) s
LEFT JOIN claims c ON c.status = s.status AND c.validity_to IS NULL
GROUP BY s.status""",

    "flag_high_amounts": """
SELECT claim_id, coalesce(claimed > 10000.00, false) AS flagged FROM claims WHERE validity_to IS NULL""",

    "check_dates": """
SELECT claim_id, CASE WHEN (date_from IS NULL AND date_to IS NULL) OR coalesce(date_claimed < date_from, false)
  THEN 9 ELSE 0 END AS reason
FROM claims WHERE validity_to IS NULL AND status = 2""",

    "audit_links": """
SELECT DISTINCT batch_run_id AS run_id, coalesce(legacy_id, claim_id) AS claim_id
FROM claims WHERE batch_run_id IS NOT NULL""",

    "valid_rows": """
SELECT claim_id, uuid, status FROM claims
WHERE validity_from <= TIMESTAMP '2023-06-30 00:00:00'
  AND (validity_to IS NULL OR validity_to >= TIMESTAMP '2023-06-30 00:00:00')""",

    "check_catalog": f"""
SELECT l.line_id, CASE WHEN EXISTS (SELECT 1 FROM billables b WHERE b.catalog_id = l.catalog_id
  AND b.validity_to IS NULL) THEN 0 ELSE 1 END AS reason
FROM {CURRENT_LINES} l JOIN claims c ON c.claim_id = l.claim_id AND c.validity_to IS NULL AND c.status = 2""",

    "approved_totals": f"""
WITH l AS (
  SELECT l.claim_id, l.kind,
    round(qty_provided * coalesce(price_adjusted, price_asked, 0), 2) AS adjusted,
    CASE WHEN l.status = 2 OR c.status = 1 THEN 0 ELSE
      round(coalesce(price_approved, price_adjusted, price_asked, 0) * coalesce(qty_approved, qty_provided, 0), 2)
    END AS approved
  FROM {CURRENT_LINES} l JOIN claims c ON c.claim_id = l.claim_id AND c.validity_to IS NULL)
SELECT c.claim_id, coalesce(sum(l.adjusted), 0) AS adjusted,
  coalesce(sum(l.approved) FILTER (WHERE l.kind = 'item'), 0) AS approved_item,
  coalesce(sum(l.approved) FILTER (WHERE l.kind = 'service'), 0) AS approved_service,
  coalesce(sum(l.approved) FILTER (WHERE l.kind = 'lab'), 0) AS approved_lab,
  coalesce(sum(l.approved), 0) AS approved_total
FROM claims c LEFT JOIN l ON l.claim_id = c.claim_id WHERE c.validity_to IS NULL GROUP BY c.claim_id""",

    "policy_prior_use": """
SELECT policy_id, member_id, count(DISTINCT claim_id) AS claims,
  sum(coalesce(ded_g, 0)) AS ded_g, sum(coalesce(ded_ip, 0)) AS ded_ip, sum(coalesce(ded_op, 0)) AS ded_op,
  sum(coalesce(rem_g, 0)) AS rem_g, sum(coalesce(rem_ip, 0)) AS rem_ip, sum(coalesce(rem_op, 0)) AS rem_op
FROM ledger WHERE validity_to IS NULL GROUP BY policy_id, member_id""",

    "facility_approved_summary": """
SELECT f.facility_id, count(c.claim_id) AS claims, coalesce(sum(coalesce(c.approved, 0)), 0) AS approved
FROM (SELECT DISTINCT facility_id FROM facilities WHERE validity_to IS NULL AND level = 'H') f
LEFT JOIN claims c ON c.facility_id = f.facility_id AND c.validity_to IS NULL AND c.status = 16
GROUP BY f.facility_id""",

    "check_max_quantity": f"""
SELECT c.claim_id, EXISTS (
  SELECT 1 FROM {CURRENT_LINES} l JOIN billables b ON b.catalog_id = l.catalog_id AND b.validity_to IS NULL
  WHERE l.claim_id = c.claim_id AND b.maximum_amount IS NOT NULL AND b.maximum_amount <> 0
    AND l.qty_provided > trunc(b.maximum_amount)) AS exceeds
FROM claims c WHERE c.validity_to IS NULL AND c.status = 2""",

    "claims_billing": f"""
SELECT c.claim_id FROM claims c WHERE c.validity_to IS NULL
  AND EXISTS (SELECT 1 FROM {CURRENT_LINES} l JOIN billables b ON b.catalog_id = l.catalog_id
              AND b.validity_to IS NULL AND b.kind = 'item'
              WHERE l.claim_id = c.claim_id AND l.kind = 'item' AND b.code IN ('I00001', 'I00002', 'I00003'))
  AND EXISTS (SELECT 1 FROM {CURRENT_LINES} l JOIN billables b ON b.catalog_id = l.catalog_id
              AND b.validity_to IS NULL AND b.kind = 'service'
              WHERE l.claim_id = c.claim_id AND l.kind = 'service' AND b.code IN ('S02001'))""",

    "search_attachments": """
SELECT a.attachment_id, a.claim_id FROM claim_attachments a
JOIN claims c ON c.claim_id = a.claim_id AND c.validity_to IS NULL AND c.status = 16
WHERE a.validity_to IS NULL AND a.general_type = 'FILE' AND lower(a.title) LIKE '%lab%'
  AND a.mime = 'application/pdf'""",

    "batch_stats": f"""
WITH lc AS (
  SELECT claim_id,
    count(*) FILTER (WHERE kind = 'item' AND status = 1) AS items_passed,
    count(*) FILTER (WHERE kind = 'service' AND status = 1) AS services_passed,
    count(*) FILTER (WHERE kind = 'lab' AND status = 1) AS labs_passed,
    count(*) FILTER (WHERE kind = 'item' AND status = 2) AS items_rejected,
    count(*) FILTER (WHERE kind = 'service' AND status = 2) AS services_rejected,
    count(*) FILTER (WHERE kind = 'lab' AND status = 2) AS labs_rejected
  FROM {CURRENT_LINES} GROUP BY claim_id)
SELECT c.batch_run_id AS run_id, count(*) AS claims,
  count(*) FILTER (WHERE c.status = 4) AS checked, count(*) FILTER (WHERE c.status = 8) AS processed,
  count(*) FILTER (WHERE c.status = 16) AS valuated, count(*) FILTER (WHERE c.status = 1) AS rejected,
  count(*) FILTER (WHERE c.status = 22) AS flagged,
  coalesce(sum(items_passed), 0) AS items_passed, coalesce(sum(services_passed), 0) AS services_passed,
  coalesce(sum(labs_passed), 0) AS labs_passed, coalesce(sum(items_rejected), 0) AS items_rejected,
  coalesce(sum(services_rejected), 0) AS services_rejected, coalesce(sum(labs_rejected), 0) AS labs_rejected
FROM claims c LEFT JOIN lc ON lc.claim_id = c.claim_id
WHERE c.validity_to IS NULL AND c.batch_run_id IS NOT NULL GROUP BY c.batch_run_id""",

    "check_codes": """
WITH b AS (SELECT * FROM claims WHERE validity_to IS NULL AND status = 2)
SELECT b.claim_id, b.code,
  CASE WHEN b.code IS NULL OR b.code = '' THEN NULL
       WHEN length(b.code) > 20 THEN NULL
       WHEN EXISTS (SELECT 1 FROM claims o WHERE o.validity_to IS NULL AND o.status <> 2 AND o.code = b.code) THEN NULL
       WHEN EXISTS (SELECT 1 FROM b b2 WHERE b2.code = b.code AND b2.claim_id < b.claim_id) THEN NULL
       ELSE 1 END IS NOT NULL AS ok,
  CASE WHEN b.code IS NULL OR b.code = '' THEN 'missing'
       WHEN length(b.code) > 20 THEN 'too_long'
       WHEN EXISTS (SELECT 1 FROM claims o WHERE o.validity_to IS NULL AND o.status <> 2 AND o.code = b.code)
         THEN 'taken'
       WHEN EXISTS (SELECT 1 FROM b b2 WHERE b2.code = b.code AND b2.claim_id < b.claim_id) THEN 'repeated'
  END AS reason
FROM b""",
}

BATCH_LINES = f"""(SELECT l.*, c.member_id, c.facility_id, c.date_from, c.date_to, c.date_claimed,
  coalesce(c.date_to, c.date_from) AS d
  FROM {CURRENT_LINES} l JOIN claims c ON c.claim_id = l.claim_id AND c.validity_to IS NULL AND c.status = 2)"""

QUERIES.update({
    "check_frequency": f"""
SELECT b.line_id, CASE WHEN coalesce(e.frequency, 0) > 0 AND EXISTS (
    SELECT 1 FROM claims p JOIN {CURRENT_LINES} pl ON pl.claim_id = p.claim_id
    WHERE p.validity_to IS NULL AND p.status > 2 AND p.member_id = b.member_id AND p.claim_id <> b.claim_id
      AND pl.status = 1 AND coalesce(pl.rejection_reason, 0) = 0 AND pl.catalog_id = b.catalog_id
      AND coalesce(p.date_to, p.date_from) BETWEEN b.d - e.frequency AND b.d)
  THEN 5 ELSE 0 END AS reason
FROM {BATCH_LINES} b LEFT JOIN billables e ON e.catalog_id = b.catalog_id AND e.validity_to IS NULL""",

    "check_price_list": f"""
SELECT b.line_id, CASE WHEN EXISTS (
    SELECT 1 FROM facilities f JOIN price_entries p
      ON p.price_list_id = CASE WHEN b.kind = 'item' THEN f.item_price_list_id
                                WHEN b.kind = 'service' THEN f.service_price_list_id
                                ELSE coalesce(f.lab_price_list_id, f.service_price_list_id) END
    WHERE f.facility_id = b.facility_id AND f.validity_to IS NULL AND p.catalog_id = b.catalog_id
      AND p.kind = CASE WHEN b.kind = 'item' THEN 'item' ELSE 'service' END
      AND CAST(p.validity_from AS DATE) <= b.d AND (p.validity_to IS NULL OR CAST(p.validity_to AS DATE) >= b.d))
  THEN 0 ELSE 2 END AS reason
FROM {BATCH_LINES} b""",

    "check_care_type": f"""
SELECT b.line_id, CASE
  WHEN f.facility_id IS NULL OR e.catalog_id IS NULL THEN 0
  WHEN coalesce(nullif(trim(f.care_type), ''), 'B') = 'O' AND (coalesce(b.date_to, b.date_from) <> b.date_from
       OR e.care_type = 'I') THEN 10
  WHEN coalesce(nullif(trim(f.care_type), ''), 'B') = 'I' AND e.care_type = 'O' THEN 10
  ELSE 0 END AS reason
FROM {BATCH_LINES} b
LEFT JOIN facilities f ON f.facility_id = b.facility_id AND f.validity_to IS NULL
LEFT JOIN billables e ON e.catalog_id = b.catalog_id AND e.validity_to IS NULL""",

    "check_patient_category": f"""
SELECT b.line_id, CASE WHEN e.patient_category = 0 OR (e.patient_category & m.mask) = m.mask THEN 0 ELSE 4 END
  AS reason
FROM {BATCH_LINES} b
JOIN (SELECT member_id, dob, gender FROM insurees WHERE validity_to IS NULL) i ON i.member_id = b.member_id
JOIN billables e ON e.catalog_id = b.catalog_id AND e.validity_to IS NULL
CROSS JOIN LATERAL (SELECT (CASE i.gender WHEN 'M' THEN 1 WHEN 'F' THEN 2 ELSE 0 END)
  + (CASE WHEN i.dob IS NULL OR i.dob + INTERVAL 18 YEAR <= b.d THEN 4 ELSE 8 END) AS mask) m""",

    "valid_policies": """
SELECT DISTINCT c.claim_id, ip.policy_id
FROM claims c
JOIN insuree_policies ip ON ip.member_id = c.member_id
JOIN policies p ON p.policy_id = ip.policy_id
WHERE c.validity_to IS NULL
  AND CAST(ip.validity_from AS DATE) <= coalesce(c.date_to, c.date_from)
  AND (ip.validity_to IS NULL OR CAST(ip.validity_to AS DATE) >= coalesce(c.date_to, c.date_from))
  AND ip.effective_date <= coalesce(c.date_to, c.date_from) AND ip.expiry_date >= coalesce(c.date_to, c.date_from)
  AND CAST(p.validity_from AS DATE) <= coalesce(c.date_to, c.date_from)
  AND (p.validity_to IS NULL OR CAST(p.validity_to AS DATE) >= coalesce(c.date_to, c.date_from))
  AND p.status IN (2, 8)
  AND p.effective_date <= coalesce(c.date_to, c.date_from) AND p.expiry_date >= coalesce(c.date_to, c.date_from)""",

    "claim_category": f"""
WITH cand AS (
  SELECT l.claim_id, e.category FROM {CURRENT_LINES} l
  JOIN billables e ON e.catalog_id = l.catalog_id AND e.validity_to IS NULL
  WHERE l.kind = 'service' AND e.category IS NOT NULL
  UNION ALL
  SELECT claim_id, 'H' FROM claims WHERE validity_to IS NULL AND coalesce(date_to, date_from) <> date_from)
SELECT c.claim_id, coalesce(
  (SELECT category FROM cand WHERE cand.claim_id = c.claim_id
   ORDER BY list_position(['S', 'D', 'A', 'H', 'C', 'O', 'V'], category) LIMIT 1), 'V') AS category
FROM claims c WHERE c.validity_to IS NULL""",

    "flag_frequent_visits": """
SELECT c.claim_id, count(DISTINCT k.check_in_id) AS check_ins, count(DISTINCT k.check_in_id) >= 3 AS flagged
FROM claims c LEFT JOIN check_ins k ON k.member_id = c.member_id
  AND k.check_in_at >= CAST(c.date_from - 30 AS TIMESTAMP)
  AND k.check_in_at < CAST(c.date_from + 1 AS TIMESTAMP)
WHERE c.validity_to IS NULL GROUP BY c.claim_id""",

    "referral_report": """
WITH cl AS (SELECT * FROM claims WHERE validity_to IS NULL AND date_claimed BETWEEN DATE '2024-01-01' AND DATE '2024-12-31')
SELECT f.facility_id, f.code AS facility_code, f.district_id,
  nullif((SELECT count(*) FROM cl WHERE cl.facility_id = f.facility_id), 0) AS claims,
  nullif((SELECT count(*) FROM cl JOIN insurees i ON i.member_id = cl.member_id AND i.validity_to IS NULL
          WHERE cl.visit_type = 'R' AND cl.facility_id <> f.facility_id AND i.facility_id = f.facility_id
            AND coalesce(cl.date_to, cl.date_from) = cl.date_from), 0) AS referred_op,
  nullif((SELECT count(*) FROM cl JOIN insurees i ON i.member_id = cl.member_id AND i.validity_to IS NULL
          WHERE cl.visit_type = 'R' AND cl.facility_id <> f.facility_id AND i.facility_id = f.facility_id
            AND coalesce(cl.date_to, cl.date_from) <> cl.date_from), 0) AS referred_ip
FROM facilities f WHERE f.validity_to IS NULL AND f.level IN ('D', 'C')""",
})

# Covering benefit rows of the entered claims' lines, written out in full.
_COVER = f"""
WITH bl AS {BATCH_LINES},
ins AS (SELECT member_id, dob FROM insurees WHERE validity_to IS NULL),
vp AS (
  SELECT c.claim_id, ip.policy_id,
    arg_min(ip.effective_date, ip.insuree_policy_id) AS link_effective,
    arg_min(ip.expiry_date, ip.insuree_policy_id) AS link_expiry,
    any_value(p.effective_date) AS policy_effective, any_value(p.expiry_date) AS policy_expiry,
    any_value(p.product_id) AS product_id, any_value(p.stage) AS stage, any_value(p.start_date) AS start_date
  FROM claims c
  JOIN insuree_policies ip ON ip.member_id = c.member_id
  JOIN policies p ON p.policy_id = ip.policy_id
  WHERE c.validity_to IS NULL AND c.status = 2
    AND CAST(ip.validity_from AS DATE) <= coalesce(c.date_to, c.date_from)
    AND (ip.validity_to IS NULL OR CAST(ip.validity_to AS DATE) >= coalesce(c.date_to, c.date_from))
    AND ip.effective_date <= coalesce(c.date_to, c.date_from) AND ip.expiry_date >= coalesce(c.date_to, c.date_from)
    AND CAST(p.validity_from AS DATE) <= coalesce(c.date_to, c.date_from)
    AND (p.validity_to IS NULL OR CAST(p.validity_to AS DATE) >= coalesce(c.date_to, c.date_from))
    AND p.status IN (2, 8)
    AND p.effective_date <= coalesce(c.date_to, c.date_from) AND p.expiry_date >= coalesce(c.date_to, c.date_from)
  GROUP BY c.claim_id, ip.policy_id),
ben AS (SELECT pr.product_id, unnest(pr.benefits, recursive := true) FROM products pr WHERE pr.validity_to IS NULL),
cover AS (
  SELECT bl.line_id, bl.claim_id, bl.member_id, bl.kind, bl.catalog_id, bl.d,
    coalesce(bl.qty_approved, bl.qty_provided) AS q,
    (ins.dob IS NULL OR ins.dob + INTERVAL 18 YEAR <= bl.d) AS adult,
    vp.policy_id, vp.product_id, vp.stage, vp.start_date, vp.link_effective, vp.policy_effective,
    greatest(vp.policy_effective, vp.link_effective) AS effective, least(vp.policy_expiry, vp.link_expiry) AS expiry,
    ben.*
  FROM bl LEFT JOIN ins ON ins.member_id = bl.member_id
  JOIN vp ON vp.claim_id = bl.claim_id
  JOIN ben ON ben.product_id = vp.product_id AND ben.catalog_id = bl.catalog_id
    AND ben.kind = CASE WHEN bl.kind = 'item' THEN 'item' ELSE 'service' END AND ben.validity_to IS NULL),
prior_lines AS (
  SELECT p.member_id, coalesce(p.date_to, p.date_from) AS pd, pl.catalog_id,
    coalesce(pl.qty_approved, pl.qty_provided) AS pq
  FROM claims p JOIN {CURRENT_LINES} pl ON pl.claim_id = p.claim_id
  WHERE p.validity_to IS NULL AND p.status > 2 AND pl.status = 1 AND coalesce(pl.rejection_reason, 0) = 0)
"""

QUERIES.update({
    "check_waiting_period": _COVER + """
SELECT line_id, max(CASE WHEN coalesce(CASE WHEN adult THEN waiting_period_adult ELSE waiting_period_child END, 0) <> 0
  AND (stage = 'N' OR link_effective > policy_effective)
  AND d < link_effective + to_months(CASE WHEN adult THEN waiting_period_adult ELSE waiting_period_child END)
  THEN 17 ELSE 0 END) AS reason
FROM cover GROUP BY line_id""",

    "check_quantity_limit": _COVER + """,
rows AS (
  SELECT c.line_id, CASE WHEN c.adult THEN c.limit_no_adult ELSE c.limit_no_child END AS lim, c.q,
    coalesce((SELECT sum(pq) FROM prior_lines pl WHERE pl.member_id = c.member_id AND pl.catalog_id = c.catalog_id
              AND pl.pd BETWEEN c.effective AND c.expiry), 0) AS used
  FROM cover c),
judged AS (
  SELECT line_id,
    lim IS NOT NULL AND lim >= 0 AND used + q > lim AND lim - used <= 0 AS fail,
    CASE WHEN lim IS NOT NULL AND lim >= 0 AND used + q > lim AND lim - used > 0 THEN lim - used END AS cut
  FROM rows)
SELECT line_id, CASE WHEN bool_or(fail) THEN 16 ELSE 0 END AS reason,
  CASE WHEN bool_or(fail) THEN NULL ELSE CAST(min(cut) AS DECIMAL(18, 2)) END AS new_qty
FROM judged GROUP BY line_id""",

    "check_category_limit": _COVER + """,
cat AS (""" + QUERIES["claim_category"] + """),
rows AS (
  SELECT c.line_id, k.category AS cc, pr.max_no_hospitalization, pr.max_no_visits, pr.max_no_consultation,
    pr.max_no_surgery, pr.max_no_delivery, pr.max_no_antenatal, c.member_id, c.effective, c.expiry
  FROM cover c JOIN cat k ON k.claim_id = c.claim_id
  LEFT JOIN products pr ON pr.product_id = c.product_id AND pr.validity_to IS NULL
  WHERE c.kind = 'service'),
limits AS (
  SELECT *, CASE cc WHEN 'H' THEN max_no_hospitalization WHEN 'V' THEN max_no_visits WHEN 'C' THEN max_no_consultation
      WHEN 'S' THEN max_no_surgery WHEN 'D' THEN max_no_delivery WHEN 'A' THEN max_no_antenatal END AS mx,
    CASE cc WHEN 'H' THEN 11 WHEN 'V' THEN 12 WHEN 'C' THEN 13 WHEN 'S' THEN 14 WHEN 'D' THEN 15 WHEN 'A' THEN 19 END
      AS code,
    (SELECT count(*) FROM claims p WHERE p.validity_to IS NULL AND p.status > 2 AND p.member_id = rows.member_id
       AND coalesce(p.category, 'V') = rows.cc
       AND coalesce(p.date_to, p.date_from) BETWEEN rows.effective AND rows.expiry) AS n
  FROM rows)
SELECT line_id, max(CASE WHEN code IS NOT NULL AND mx IS NOT NULL AND mx >= 0 AND n > 0 AND n >= mx THEN code ELSE 0 END)
  AS reason
FROM limits GROUP BY line_id""",
})

QUERIES.update({
    "covering_benefits": _COVER + """,
ranked AS (
  SELECT line_id, policy_id, product_id, benefit_id, effective, expiry, stage,
    CAST(row_number() OVER (PARTITION BY line_id ORDER BY start_date + to_months(coalesce(
      CASE WHEN adult THEN waiting_period_adult ELSE waiting_period_child END, 0)), policy_id) AS INTEGER) AS rank,
    0 AS reason
  FROM cover)
SELECT * FROM ranked
UNION ALL
SELECT line_id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, 3 FROM bl WHERE line_id NOT IN (SELECT line_id FROM ranked)""",

    "claim_products": _COVER + """
SELECT DISTINCT claim_id, product_id FROM (
  SELECT claim_id, product_id FROM bl WHERE product_id IS NOT NULL
  UNION ALL SELECT claim_id, product_id FROM cover)""",

    "check_member": """
WITH b AS (SELECT * FROM claims WHERE validity_to IS NULL AND status = 2),
pol AS (""" + QUERIES["valid_policies"] + """),
e AS (
  SELECT b.claim_id, CASE
    WHEN NOT EXISTS (SELECT 1 FROM insurees i WHERE i.member_id = b.member_id AND i.validity_to IS NULL) THEN 7
    WHEN NOT EXISTS (SELECT 1 FROM pol WHERE pol.claim_id = b.claim_id)
     AND NOT EXISTS (SELECT 1 FROM insuree_policies l WHERE l.member_id = b.member_id AND l.validity_to IS NULL
                     AND l.effective_date <= b.date_from AND l.expiry_date >= coalesce(b.date_to, b.date_from)) THEN 21
    ELSE 0 END AS error
  FROM b)
SELECT claim_id, error, CASE WHEN error IN (7, 21) THEN 7 ELSE 0 END AS line_reason FROM e""",

    "entry_amounts": f"""
SELECT c.claim_id, round(coalesce(sum(
  CASE WHEN l.kind IN ('service', 'lab') AND coalesce(e.manual_price, false) THEN CAST(e.price AS DECIMAL(38, 4))
       WHEN len(coalesce(l.components, [])) > 0 THEN
         (SELECT CAST(coalesce(sum(coalesce(CAST(x.qty_provided AS DECIMAL(18, 2)) * x.price_asked, 0)), 0)
                 AS DECIMAL(38, 4)) FROM unnest(l.components) AS t(x))
       ELSE CAST(coalesce(coalesce(nullif(l.price_approved, 0), nullif(l.price_adjusted, 0), nullif(l.price_asked, 0)), 0)
          * coalesce(coalesce(nullif(l.qty_approved, 0), nullif(l.qty_provided, 0)), 0) AS DECIMAL(38, 4)) END),
  0), 2) AS claimed
FROM claims c LEFT JOIN {CURRENT_LINES} l ON l.claim_id = c.claim_id
LEFT JOIN billables e ON e.catalog_id = l.catalog_id AND e.validity_to IS NULL
WHERE c.validity_to IS NULL AND c.status = 2 GROUP BY c.claim_id""",

    "as_of_join": """
WITH c AS (SELECT claim_id, facility_id, date_from AS d FROM claims WHERE validity_to IS NULL),
cand AS (
  SELECT c.claim_id, f.facility_id AS vid, f.level,
    CASE WHEN f.validity_to IS NOT NULL AND CAST(f.validity_from AS DATE) <= c.d AND c.d <= CAST(f.validity_to AS DATE)
         THEN 0 WHEN f.validity_to IS NULL AND CAST(f.validity_from AS DATE) <= c.d THEN 1 END AS prio
  FROM c JOIN facilities f ON f.facility_id = c.facility_id OR f.legacy_id = c.facility_id),
best AS (SELECT claim_id, arg_min(vid, (prio, vid)) AS version_id, arg_min(level, (prio, vid)) AS level
         FROM cand WHERE prio IS NOT NULL GROUP BY claim_id)
SELECT c.claim_id, best.version_id, best.level FROM c LEFT JOIN best USING (claim_id)""",

    "diagnosis_outliers": """
WITH a AS (SELECT icd_id, avg(approved) AS avg_approved, sum(approved) AS s, count(approved) AS n FROM claims
           WHERE validity_to IS NULL AND date_claimed > DATE '2024-01-01' GROUP BY icd_id HAVING count(approved) > 0)
SELECT c.claim_id, c.icd_id, c.claimed, CAST(a.s AS DOUBLE) / a.n AS avg_approved
FROM claims c JOIN a USING (icd_id)
WHERE c.validity_to IS NULL AND c.claimed IS NOT NULL AND c.claimed * a.n * 100 > 150 * a.s""",

    "claim_details": f"""
SELECT c.claim_id, c.uuid, i.number AS member_number,
  CASE WHEN i.member_id IS NOT NULL THEN concat_ws(' ', i.other_names, i.last_name) END AS member_name,
  f.code AS facility_code, f.name AS facility_name,
  (SELECT count(*) FROM {CURRENT_LINES} l WHERE l.claim_id = c.claim_id) AS lines,
  (SELECT count(*) FROM claim_attachments a WHERE a.claim_id = c.claim_id AND a.validity_to IS NULL) AS attachments
FROM claims c
LEFT JOIN insurees i ON i.member_id = c.member_id AND i.validity_to IS NULL
LEFT JOIN facilities f ON f.facility_id = c.facility_id AND f.validity_to IS NULL
WHERE c.validity_to IS NULL""",

    "page_claims": """
WITH r AS (SELECT claim_id, row_number() OVER (ORDER BY claimed DESC NULLS LAST, date_from ASC NULLS LAST, claim_id)
                  AS position, count(*) OVER () AS total FROM claims WHERE validity_to IS NULL)
SELECT claim_id, position, total FROM r WHERE position BETWEEN 201 AND 300""",

    "visible_statuses": """
SELECT claim_id, status FROM claims WHERE validity_to IS NULL AND status IN (2, 4, 16)""",

    "claims_by_attachment": """
SELECT c.claim_id, EXISTS (SELECT 1 FROM claim_attachments a WHERE a.claim_id = c.claim_id AND a.validity_to IS NULL)
  AS has_attachments
FROM claims c WHERE c.validity_to IS NULL""",

    "remunerate_by_ratio": f"""
SELECT l.line_id, round(0.9 * round(coalesce(l.price_approved, l.price_adjusted, l.price_asked, 0)
  * coalesce(l.qty_approved, l.qty_provided, 0), 2), 2) AS remunerated_amount
FROM {CURRENT_LINES} l JOIN claims c ON c.claim_id = l.claim_id AND c.validity_to IS NULL AND c.status = 16
WHERE coalesce(l.rejection_reason, 0) = 0""",

    "roll_up_totals": f"""
SELECT c.claim_id, round(coalesce(sum(coalesce(l.price_valuated, 0)), 0), 2) AS valuated, 16 AS status
FROM claims c LEFT JOIN (SELECT * FROM {CURRENT_LINES} WHERE coalesce(rejection_reason, 0) = 0) l
  ON l.claim_id = c.claim_id
WHERE c.validity_to IS NULL AND c.status = 8 GROUP BY c.claim_id""",

    "member_utilization": f"""
WITH m AS (SELECT member_id, family_id, family_location_id AS location_id FROM insurees
           WHERE validity_to IS NULL AND status = 'AC'),
v AS (SELECT m.location_id, {Y} AS eth_year, {M} AS eth_month, count(DISTINCT c.member_id) AS visited
      FROM claims c JOIN m ON m.member_id = c.member_id WHERE c.validity_to IS NULL GROUP BY ALL),
a AS (SELECT location_id, count(DISTINCT member_id) AS active FROM m
      WHERE family_id IN (SELECT family_id FROM policies WHERE validity_to IS NULL AND status = 2) GROUP BY ALL)
SELECT v.location_id, v.eth_year, v.eth_month, v.visited, a.active,
  round(CAST(v.visited AS DECIMAL(20, 6)) * 100 / a.active, 2) AS pct
FROM v JOIN a USING (location_id)""",

    "top_billables": f"""
SELECT f.district_id AS location_id, f.district_name AS location_name, {Y} AS eth_year, {M} AS eth_month,
  l.kind, l.catalog_id, e.name, count(*) AS frequency, sum(l.qty_provided) AS total_quantity,
  sum(l.price_asked) AS total_price, sum(l.qty_provided * l.price_asked) AS total_cost
FROM claims c JOIN {CURRENT_LINES} l ON l.claim_id = c.claim_id
JOIN billables e ON e.catalog_id = l.catalog_id AND e.validity_to IS NULL
JOIN facilities f ON f.facility_id = c.facility_id AND f.validity_to IS NULL
WHERE c.validity_to IS NULL AND l.kind IN ('item', 'service')
GROUP BY ALL
ORDER BY location_name, total_cost DESC, location_id, kind, catalog_id, eth_year, eth_month
LIMIT 10""",

    "check_restores": """
SELECT c.claim_id, c.restore_id,
  EXISTS (SELECT 1 FROM claims s WHERE s.claim_id = c.restore_id AND s.validity_to IS NULL AND s.status = 1) AS ok,
  CASE WHEN EXISTS (SELECT 1 FROM claims s WHERE s.claim_id = c.restore_id AND s.validity_to IS NULL
                    AND s.status = 1) THEN NULL ELSE 'source' END AS reason,
  (SELECT count(*) FROM claims o WHERE o.validity_to IS NULL AND o.restore_id = c.restore_id) AS restores
FROM claims c WHERE c.validity_to IS NULL AND c.restore_id IS NOT NULL""",
})

_CLAIM_YEAR = _ETH.format(d="date_claimed")

QUERIES.update({
    # Each new code continues its year's sequence from the highest all-digit code of that year.
    "assign_codes": f"""
WITH need AS (
  SELECT claim_id, CAST({_CLAIM_YEAR} AS VARCHAR) || '-' AS prefix
  FROM claims WHERE validity_to IS NULL AND status = 2 AND (code IS NULL OR trim(code) = '')
), base AS (
  SELECT p.prefix, max(CAST(substr(c.code, length(p.prefix) + 1) AS DECIMAL(38,0))) AS b
  FROM (SELECT DISTINCT prefix FROM need WHERE prefix IS NOT NULL) p
  JOIN claims c ON c.validity_to IS NULL AND c.code IS NOT NULL AND starts_with(c.code, p.prefix)
   AND regexp_full_match(substr(c.code, length(p.prefix) + 1), '[0-9]+')
  GROUP BY p.prefix
)
SELECT n.claim_id,
  n.prefix || lpad(CAST(coalesce(b.b, 0) + row_number() OVER (PARTITION BY n.prefix ORDER BY n.claim_id)
                        AS VARCHAR), 9, '0') AS code
FROM need n LEFT JOIN base b ON b.prefix = n.prefix""",
})

QUERIES.update({
    "claim_to_premium_ratio": f"""
WITH p AS (SELECT policy_id, product_id, {_ETH.format(d="start_date")} AS cover_year, coalesce(value, 0) AS value,
             coalesce((SELECT sum(rem_g) FROM ledger l WHERE l.policy_id = p.policy_id AND l.validity_to IS NULL), 0) AS paid
           FROM policies p WHERE validity_to IS NULL AND status IN (2, 8))
SELECT product_id, cover_year, count(*) AS policies, sum(value) AS premium, sum(paid) AS paid,
  round(CAST(sum(paid) * 100 AS DECIMAL(30, 2)) / nullif(sum(value), 0), 2) AS pct
FROM p GROUP BY ALL""",

    # Every month's state is read from the ledger anew.
    "claims_development": """
WITH c AS (SELECT claim_id, date_trunc('month', date_from)::DATE AS visit_month FROM claims
           WHERE validity_to IS NULL AND date_from BETWEEN DATE '2021-01-01' AND DATE '2024-12-31'),
g AS (SELECT visit_month, CAST(unnest(range(0, datediff('month', visit_month, DATE '2025-12-01') + 1)) AS INT) AS lag
      FROM (SELECT DISTINCT visit_month FROM c)),
s AS (SELECT g.visit_month, g.lag, count(DISTINCT l.claim_id) AS claims, coalesce(sum(l.rem_g), 0) AS paid
      FROM g LEFT JOIN (SELECT * FROM c JOIN ledger USING (claim_id)) l
        ON l.visit_month = g.visit_month AND l.validity_from < g.visit_month + to_months(g.lag + 1)
       AND (l.validity_to IS NULL OR l.validity_to >= g.visit_month + to_months(g.lag + 1))
      GROUP BY ALL)
SELECT *, paid - coalesce(lag(paid) OVER (PARTITION BY visit_month ORDER BY s.lag), 0) AS added FROM s""",

    "facility_cost_index": """
WITH c AS (SELECT facility_id, approved, avg(CAST(approved AS DOUBLE)) OVER (
             PARTITION BY icd_id, coalesce(date_to, date_from) IS DISTINCT FROM date_from) AS expected
           FROM claims WHERE validity_to IS NULL AND approved IS NOT NULL
             AND facility_id IN (SELECT facility_id FROM facilities WHERE validity_to IS NULL))
SELECT facility_id, count(*) AS claims, sum(approved) AS actual, sum(expected) AS expected,
  sum(approved) / nullif(sum(expected), 0) AS cost_index
FROM c GROUP BY facility_id""",

    "reconcile_claims": f"""
WITH s AS (
  SELECT c.claim_id, c.remunerated AS header_paid,
    coalesce((SELECT sum(remunerated_amount) FROM {CURRENT_LINES} l
              WHERE l.claim_id = c.claim_id AND coalesce(rejection_reason, 0) = 0), 0) AS lines_paid,
    coalesce((SELECT sum(rem_g) FROM ledger l WHERE l.claim_id = c.claim_id AND validity_to IS NULL), 0) AS ledger_paid,
    c.claim_id IN (SELECT claim_id FROM ledger WHERE validity_to IS NULL) AS posted,
    c.claim_id IN (SELECT claim_id FROM claim_lines WHERE validity_to IS NULL AND price_origin = 'R'
                   AND coalesce(rejection_reason, 0) = 0) AS relative,
    c.claim_id IN (SELECT claim_id FROM ledger WHERE validity_to IS NULL
                   GROUP BY claim_id, policy_id HAVING count(*) > 1) AS repeated
  FROM claims c WHERE c.validity_to IS NULL AND c.status IN (16, 23)
), i AS (
  SELECT *, list_filter([CASE WHEN NOT posted THEN 'no_ledger' END,
    CASE WHEN ledger_paid > lines_paid AND NOT relative THEN 'ledger_above_lines' END,
    CASE WHEN header_paid NOT IN (lines_paid, ledger_paid) THEN 'header' END,
    CASE WHEN repeated THEN 'repeated_posting' END], lambda x: x IS NOT NULL) AS issues FROM s
)
SELECT claim_id, lines_paid, ledger_paid, header_paid, issues FROM i WHERE len(issues) > 0""",
})

QUERIES.update({
    # Shares in whole millionths, as the division of whole cents cuts them off.
    "pay_batch_runs": f"""
WITH c AS (SELECT claim_id, batch_run_id AS run_id FROM claims WHERE validity_to IS NULL AND status = 8 AND batch_run_id IS NOT NULL),
l AS (
  SELECT c.claim_id, c.run_id, round(coalesce(price_approved, price_adjusted, price_asked, 0) * coalesce(qty_approved, qty_provided, 0), 2) AS due
  FROM {CURRENT_LINES} x JOIN c USING (claim_id) WHERE coalesce(rejection_reason, 0) = 0),
r AS (
  SELECT run_id, CASE WHEN coalesce(sum(due), 0) <= 20000 THEN 1000000
                      ELSE CAST(2000000 AS HUGEINT) * 1000000 // CAST(sum(due) * 100 AS HUGEINT) END AS millionths
  FROM c LEFT JOIN l USING (claim_id, run_id) GROUP BY run_id)
SELECT c.claim_id, c.run_id, CAST(r.millionths / 1000000 AS DECIMAL(7, 6)) AS ratio, coalesce(sum(l.due), 0) AS due,
  coalesce(sum((CAST(r.millionths * CAST(l.due * 100 AS HUGEINT) AS HUGEINT) + 500000) // 1000000), 0) / 100 AS remunerated, 16 AS status
FROM c JOIN r USING (run_id) LEFT JOIN l USING (claim_id, run_id) GROUP BY ALL""",

    "store_attachment_files": """
WITH a AS (SELECT attachment_id, claim_id, try(from_base64(document)) AS payload FROM claim_attachments
           WHERE validity_to IS NULL AND general_type = 'FILE')
SELECT attachment_id, '2025/01/01/' || claim_id || '/' || attachment_id AS url, octet_length(payload) AS bytes, sha256(payload) AS sha256
FROM a WHERE payload IS NOT NULL""",

    "claim_audit_trail": """
WITH v AS (
  SELECT coalesce(legacy_id, claim_id) AS claim_id, claim_id AS version_id, legacy_id IS NULL AS live, validity_from, validity_to,
    unnest([{'field': 'status', 'v': CAST(status AS VARCHAR)}, {'field': 'category', 'v': category},
      {'field': 'claimed', 'v': CAST(claimed AS VARCHAR)}, {'field': 'approved', 'v': CAST(approved AS VARCHAR)},
      {'field': 'rejection_reason', 'v': CAST(rejection_reason AS VARCHAR)}, {'field': 'review_status', 'v': CAST(review_status AS VARCHAR)},
      {'field': 'feedback_status', 'v': CAST(feedback_status AS VARCHAR)}]) AS f
  FROM claims),
w AS (
  SELECT *, lag(f.v) OVER h AS old_value, row_number() OVER h AS turn FROM v
  WINDOW h AS (PARTITION BY claim_id, f.field ORDER BY live, validity_from, version_id))
SELECT claim_id, version_id, f.field AS field, validity_from AS changed_at, old_value, f.v AS new_value
FROM w WHERE turn > 1 AND old_value IS DISTINCT FROM f.v
UNION ALL SELECT claim_id, claim_id, 'deleted', validity_to, NULL, NULL FROM claims WHERE legacy_id IS NULL AND validity_to IS NOT NULL""",

    "double_billing": f"""
WITH c AS (SELECT *, greatest(date_from, coalesce(date_to, date_from)) AS upto FROM claims WHERE validity_to IS NULL AND status <> 1),
l AS (SELECT claim_id, catalog_id,
        sum(round(coalesce(price_approved, price_adjusted, price_asked, 0) * coalesce(qty_approved, qty_provided, 0), 2)) AS amount
      FROM {CURRENT_LINES} x WHERE coalesce(rejection_reason, 0) = 0 GROUP BY ALL)
SELECT a.claim_id, b.claim_id AS other_claim_id, x.catalog_id, a.member_id, greatest(a.date_from, b.date_from) AS first_day,
  a.facility_id = b.facility_id AS same_facility, least(x.amount, y.amount) AS at_risk
FROM c a JOIN c b ON a.member_id = b.member_id AND a.claim_id < b.claim_id AND a.date_from <= b.upto AND b.date_from <= a.upto
JOIN l x ON x.claim_id = a.claim_id JOIN l y ON y.claim_id = b.claim_id AND y.catalog_id = x.catalog_id""",

    # An episode ends on a day that no stay reaches over or adjoins.
    "readmissions": """
WITH s AS (SELECT * FROM claims WHERE validity_to IS NULL AND status <> 1 AND date_to > date_from),
e AS (SELECT member_id, date_to AS last_day, arg_max(facility_id, claim_id) AS facility_id FROM s
      WHERE NOT EXISTS (SELECT 1 FROM s n WHERE n.member_id = s.member_id AND n.date_from <= s.date_to + 1 AND n.date_to > s.date_to)
      GROUP BY ALL),
r AS (SELECT e.*, EXISTS (SELECT 1 FROM s WHERE s.member_id = e.member_id AND s.date_from > e.last_day AND s.date_from <= e.last_day + 30) AS back FROM e)
SELECT facility_id, year(last_day) AS year, count(*) AS episodes, count(*) FILTER (back) AS readmitted,
  round(CAST(count(*) FILTER (back) * 100 AS DECIMAL(30, 6)) / count(*), 2) AS pct FROM r GROUP BY ALL""",

    "processing_backlog": """
WITH m AS (SELECT unnest(generate_series(DATE '2021-02-01', DATE '2026-01-01', INTERVAL 1 MONTH)) AS t)
SELECT CAST(t - INTERVAL 1 MONTH AS DATE) AS month, facility_id, CASE WHEN submit_stamp < t THEN 'process' ELSE 'submit' END AS stage,
  count(*) AS claims, sum(coalesce(claimed, 0)) AS claimed, median(date_diff('day', date_claimed, CAST(t AS DATE))) AS median_days,
  max(date_diff('day', date_claimed, CAST(t AS DATE))) AS oldest_days
FROM m JOIN claims c ON c.date_claimed < t AND (c.process_stamp IS NULL OR c.process_stamp >= t)
WHERE c.validity_to IS NULL AND c.status <> 1 GROUP BY ALL""",

    "disease_alerts": """
WITH w AS (SELECT f.district_id, c.icd_id, date_trunc('week', c.date_from)::DATE AS week_start, count(DISTINCT c.member_id) AS cases
           FROM claims c JOIN facilities f ON f.facility_id = c.facility_id AND f.validity_to IS NULL WHERE c.validity_to IS NULL GROUP BY ALL),
b AS (SELECT w.district_id, w.icd_id, w.week_start, w.cases, coalesce(p.cases, 0) AS earlier
      FROM w CROSS JOIN range(1, 9) AS r(k) LEFT JOIN w p ON p.district_id = w.district_id AND p.icd_id = w.icd_id AND p.week_start = w.week_start - 7 * CAST(k AS INT))
SELECT district_id, icd_id, week_start, cases, avg(earlier) AS mean_before FROM b WHERE week_start >= DATE '2021-03-01' AND cases >= 3
GROUP BY ALL HAVING cases > avg(earlier) + 2 * stddev_pop(earlier) + 1e-9""",
})
