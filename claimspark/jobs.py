"""Runnable jobs: each reads the claim tables under a folder and returns a DataFrame.

A job takes ``(spark, path)`` plus keyword parameters whose defaults are the
usual run (for example the as-of date of a nightly job). Jobs that change
claims write their tables under the session's shared checkpoint folder (see
:func:`claimspark.session.work_dir`) and return what they wrote.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.operators import amounts as A
from claimspark.operators import intake as I
from claimspark.operators import finance as FIN
from claimspark.operators import indicators as K
from claimspark.operators import oversight as OV
from claimspark.operators import risk as RISK
from claimspark.operators import search as Q
from claimspark.operators import validation as VAL
from claimspark.operators import pricing as P
from claimspark.operators import reports as R
from claimspark.operators import versions as V
from claimspark.operators import workflow as W
from claimspark.plans import adjudication as ADJ
from claimspark.plans import payments as PAY
from claimspark.plans import store as STORE
from claimspark.plans import valuation as PV
from claimspark.plans.store import run_step
from claimspark.session import work_dir
from claimspark.functions.columns import round_money
from claimspark.plans import publish as PUB
from claimspark.sources import attachments as ATT
from claimspark.sources import cleaning as CLEAN
from claimspark.sources import exchange as EX
from claimspark.sources.tables import ClaimTables
from claimspark.streaming import check_ins as ST
from claimspark.streaming import claim_versions as CV

AS_OF = dt.date(2025, 1, 1)
NOW = dt.datetime(2025, 1, 1, 0, 0, 0)


def tables(spark: SparkSession, path: str) -> ClaimTables:
    return ClaimTables(spark, path)


# Indicators ---------------------------------------------------------------

def with_ethiopian_period(spark: SparkSession, path: str) -> DataFrame:
    return K.claim_periods(tables(spark, path)).select("claim_id", "eth_year", "eth_month")


def medicines_per_encounter(spark: SparkSession, path: str) -> DataFrame:
    return K.medicines_per_encounter(tables(spark, path))


def top_billables(spark: SparkSession, path: str, n: int = 10) -> DataFrame:
    return K.top_billables(tables(spark, path), n)


def member_utilization(spark: SparkSession, path: str) -> DataFrame:
    return K.member_utilization(tables(spark, path))


def approx_member_utilization(spark: SparkSession, path: str) -> DataFrame:
    return K.approx_member_utilization(tables(spark, path))


def contracted_facilities(spark: SparkSession, path: str, as_of: dt.date = AS_OF) -> DataFrame:
    return K.contracted_facilities(tables(spark, path), as_of)


def referred_patients(spark: SparkSession, path: str) -> DataFrame:
    return K.referred_patients(tables(spark, path))


def approx_referred_patients(spark: SparkSession, path: str) -> DataFrame:
    return K.approx_referred_patients(tables(spark, path))


def facility_visits(spark: SparkSession, path: str) -> DataFrame:
    return K.facility_visits(tables(spark, path))


def claim_value_by_outcome(spark: SparkSession, path: str) -> DataFrame:
    return K.claim_value_by_outcome(tables(spark, path))


# Amounts and summaries ------------------------------------------------------



def line_amounts(spark: SparkSession, path: str) -> DataFrame:
    return A.line_amounts(tables(spark, path))


def claimed_totals(spark: SparkSession, path: str) -> DataFrame:
    return A.claimed_totals(tables(spark, path))


def approved_totals(spark: SparkSession, path: str) -> DataFrame:
    return A.approved_totals(tables(spark, path))


def remunerate_by_ratio(spark: SparkSession, path: str, status: int = 16, ratio: float = 0.9) -> DataFrame:
    t = tables(spark, path)
    return A.remunerate_by_ratio(t, t.current_claims((status,)), ratio)


def roll_up_totals(spark: SparkSession, path: str, field: str = "valuated", status: int = 8) -> DataFrame:
    t = tables(spark, path)
    return A.roll_up_totals(t, t.current_claims((status,)), field)


def status_counts(spark: SparkSession, path: str, statuses: tuple[int, ...] = (2, 4, 16, 16, 99)) -> DataFrame:
    return A.status_counts(tables(spark, path).current_claims(), list(statuses))


def facility_approved_summary(spark: SparkSession, path: str, levels: tuple[str, ...] = ("H",)) -> DataFrame:
    t = tables(spark, path)
    requested = t.current("facilities").filter(F.col("level").isin(list(levels)))
    return A.facility_approved_summary(t.current_claims(), requested)


def batch_stats(spark: SparkSession, path: str) -> DataFrame:
    return A.batch_stats(tables(spark, path))


def attachment_counts(spark: SparkSession, path: str) -> DataFrame:
    return A.attachment_counts(tables(spark, path))


def policy_prior_use(spark: SparkSession, path: str) -> DataFrame:
    return A.policy_prior_use(tables(spark, path).ledger)


# Versions ---------------------------------------------------------------------

def valid_rows(spark: SparkSession, path: str, at: dt.datetime | None = dt.datetime(2023, 6, 30)) -> DataFrame:
    return V.valid_rows(tables(spark, path).claims, at).select("claim_id", "uuid", "status")


def as_of_join(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    out = V.as_of_join(t.current_claims().select("claim_id", "facility_id", "date_from"), "facility_id",
                       "date_from", t.facilities, "facility_id", ["level"], fact_id="claim_id")
    return out.select("claim_id", "version_id", "level")


def claim_audit_trail(spark: SparkSession, path: str) -> DataFrame:
    """Every change made to a claim, for auditors."""
    return V.audit_trail(tables(spark, path).claims)


# Search -----------------------------------------------------------------------

def filter_claims(spark: SparkSession, path: str, criteria: Q.ClaimCriteria | None = None) -> DataFrame:
    criteria = criteria or Q.ClaimCriteria(
        status=16, date_from=(dt.date(2023, 1, 1), dt.date(2023, 12, 31)),
        claimed=(Decimal("1000.00"), Decimal("50000.00")), visit_type="O", code="-00", code_match="contains",
        facility_levels=["H", "C"], member_genders=["F"], has_lines=True)
    return Q.filter_claims(tables(spark, path), criteria).select("claim_id", "code")


def visible_statuses(spark: SparkSession, path: str, rights: tuple[int, ...] = (2, 4, 16),
                     status: int | None = None, statuses: list[int] | None = None) -> DataFrame:
    claims = tables(spark, path).current_claims()
    return Q.visible_statuses(claims, list(rights), status, statuses).select("claim_id", "status")


def claims_billing(spark: SparkSession, path: str, items: tuple[str, ...] = ("I00001", "I00002", "I00003"),
                   services: tuple[str, ...] = ("S02001",)) -> DataFrame:
    return Q.claims_billing(tables(spark, path), list(items), list(services)).select("claim_id")


def claims_by_attachment(spark: SparkSession, path: str, mode: int = 0) -> DataFrame:
    return Q.claims_by_attachment(tables(spark, path), mode).select("claim_id", "has_attachments")


def claims_matching_json(spark: SparkSession, path: str, fragment: dict | None = None) -> DataFrame:
    fragment = fragment if fragment is not None else {"scheme": {"tier": 2}}
    return Q.claims_matching_json(tables(spark, path).current_claims(), fragment).select("claim_id")


def diagnosis_outliers(spark: SparkSession, path: str, pct: float = 50, as_of: dt.date = AS_OF) -> DataFrame:
    out = Q.diagnosis_outliers(tables(spark, path).current_claims(), pct, as_of)
    return out.select("claim_id", "icd_id", "claimed", "avg_approved")


def page_claims(spark: SparkSession, path: str, order_by: tuple[str, ...] = ("-claimed", "date_from", "claim_id"),
                first: int = 100, offset: int = 200) -> DataFrame:
    out = Q.page_claims(tables(spark, path).current_claims(), list(order_by), first, offset)
    return out.select("claim_id", "position", "total")


def claim_details(spark: SparkSession, path: str) -> DataFrame:
    return Q.claim_details(tables(spark, path))


def search_attachments(spark: SparkSession, path: str) -> DataFrame:
    c = Q.AttachmentCriteria(general_type="FILE", title_contains="lab", mime="application/pdf",
                             claim=Q.ClaimCriteria(status=16))
    return Q.search_attachments(tables(spark, path), c).select("attachment_id", "claim_id")


# Validation -------------------------------------------------------------------

def _batch(spark: SparkSession, path: str):
    t = tables(spark, path)
    return t, VAL.batch_claims(t)


def claim_category(spark: SparkSession, path: str) -> DataFrame:
    return VAL.claim_category(tables(spark, path))


def valid_policies(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return VAL.valid_policies(t, t.current_claims())


def covering_benefits(spark: SparkSession, path: str) -> DataFrame:
    return VAL.covering_benefits(*_batch(spark, path))


def claim_products(spark: SparkSession, path: str) -> DataFrame:
    return VAL.claim_products(*_batch(spark, path))


def check_dates(spark: SparkSession, path: str) -> DataFrame:
    return VAL.check_dates(_batch(spark, path)[1])


def check_member(spark: SparkSession, path: str) -> DataFrame:
    return VAL.check_member(*_batch(spark, path))


def check_catalog(spark: SparkSession, path: str) -> DataFrame:
    return VAL.check_catalog(*_batch(spark, path))


def check_price_list(spark: SparkSession, path: str) -> DataFrame:
    return VAL.check_price_list(*_batch(spark, path))


def check_care_type(spark: SparkSession, path: str) -> DataFrame:
    return VAL.check_care_type(*_batch(spark, path))


def check_patient_category(spark: SparkSession, path: str) -> DataFrame:
    return VAL.check_patient_category(*_batch(spark, path))


def check_frequency(spark: SparkSession, path: str) -> DataFrame:
    return VAL.check_frequency(*_batch(spark, path))


def check_waiting_period(spark: SparkSession, path: str) -> DataFrame:
    return VAL.check_waiting_period(*_batch(spark, path))


def check_quantity_limit(spark: SparkSession, path: str) -> DataFrame:
    return VAL.check_quantity_limit(*_batch(spark, path))


def check_category_limit(spark: SparkSession, path: str) -> DataFrame:
    return VAL.check_category_limit(*_batch(spark, path))


def validate_claims(spark: SparkSession, path: str) -> DataFrame:
    out = VAL.validate_claims(*_batch(spark, path))
    return out.select("claim_id", "line_id", "kind", "reason", "claim_ok")


def batch_frequency_check(spark: SparkSession, path: str) -> DataFrame:
    return VAL.batch_frequency_check(*_batch(spark, path))


# Pricing and valuation ----------------------------------------------------------

def _checked(spark: SparkSession, path: str):
    t = tables(spark, path)
    return t, t.current_claims((4,))


def assign_products(spark: SparkSession, path: str) -> DataFrame:
    t, b = _batch(spark, path)
    return P.assign_products(t, b).drop("claim_id")


def verify_packages(spark: SparkSession, path: str) -> DataFrame:
    return P.verify_packages(tables(spark, path)).select("line_id", "matches")


def unit_prices(spark: SparkSession, path: str) -> DataFrame:
    t, b = _checked(spark, path)
    return PV.priced_lines(t, b).select("line_id", "unit_price")


def policy_context(spark: SparkSession, path: str) -> DataFrame:
    t, b = _checked(spark, path)
    lines = t.current_lines(b)
    return P.policy_context(t, b, lines).select("claim_id", "policy_id", "version_id", "members", "hospital_visit")


def cost_sharing_terms(spark: SparkSession, path: str) -> DataFrame:
    t, b = _checked(spark, path)
    lines = t.current_lines(b)
    return P.cost_sharing_terms(t, P.policy_context(t, b, lines)).select(
        "claim_id", "policy_id", "deductible", "ded_prior", "ceiling", "ceiling_prior")


def apply_cost_sharing(spark: SparkSession, path: str) -> DataFrame:
    return PV.value_independently(*_checked(spark, path)).select("line_id", "deducted", "value")


def apply_category_ceiling(spark: SparkSession, path: str) -> DataFrame:
    return PV.value_independently(*_checked(spark, path)).select("line_id", "kept", "category_excess")


def apply_ceiling(spark: SparkSession, path: str) -> DataFrame:
    return PV.value_independently(*_checked(spark, path)).select("line_id", "paid", "exceeded", "excluded")


def settle_claims(spark: SparkSession, path: str, now: dt.datetime = NOW, run: str | None = None) -> DataFrame:
    t, b = _checked(spark, path)
    return _step(spark, "settle_claims", run, lambda: ADJ.settle_claims(t, b, now))["result"]


def post_ledger(spark: SparkSession, path: str, now: dt.datetime = NOW, run: str | None = None) -> DataFrame:
    t, b = _checked(spark, path)
    return _step(spark, "post_ledger", run, lambda: ADJ.post_ledger(t, b, now))["result"]


def policy_budget_fold(spark: SparkSession, path: str) -> DataFrame:
    t, b = _checked(spark, path)
    v = PV.value_in_order(t, b)
    return v.groupBy("claim_id", "policy_id").agg(
        F.first("ceiling").alias("ceiling"), F.first("ceiling_prior_used").alias("prior"),
        F.sum("paid").alias("paid")).select(
        "claim_id", "policy_id", "ceiling", "prior", round_money("paid").alias("paid"))


# Adjudication -------------------------------------------------------------------

def _step(spark: SparkSession, name: str, run: str | None, compute):
    return run_step(spark, work_dir(spark, name, run), compute)


def process_claims(spark: SparkSession, path: str, now: dt.datetime = NOW, run: str | None = None) -> DataFrame:
    t, b = _checked(spark, path)
    return _step(spark, "process_claims", run, lambda: ADJ.process_claims(t, b, now))["result"]


def submit_claims(spark: SparkSession, path: str, now: dt.datetime = NOW, run: str | None = None) -> DataFrame:
    t, b = _batch(spark, path)
    return _step(spark, "submit_claims", run, lambda: ADJ.submit_claims(t, b, now))["result"]


def revalue_claims(spark: SparkSession, path: str, now: dt.datetime = NOW, run: str | None = None) -> DataFrame:
    t = tables(spark, path)
    b = t.current_claims((4,)).filter(F.col("review_status") == 8)
    return _step(spark, "revalue_claims", run, lambda: ADJ.revalue_claims(t, b, now))["result"]


def adjudicate_entered_claims(spark: SparkSession, path: str, now: dt.datetime = NOW,
                              run: str | None = None) -> DataFrame:
    """Nightly run: submit every entered claim, then process every checked claim.

    Each step's changes are written before the next starts; with the same
    ``run`` name a rerun after a stop reuses finished steps.
    """
    t = tables(spark, path)
    start = t.current_claims((2, 4)).select("claim_id", F.col("status").alias("start_status"))
    folder = work_dir(spark, "adjudicate_entered_claims", run)
    sub = run_step(spark, f"{folder}/submit", lambda: ADJ.submit_claims(t, t.current_claims((2,)), now))
    t1 = STORE.merged(t, sub)
    proc = run_step(spark, f"{folder}/process", lambda: ADJ.process_claims(t1, t1.current_claims((4,)), now))
    s1 = sub["result"].select("claim_id", F.col("status").alias("submitted_status"))
    s2 = proc["result"].select("claim_id", F.col("status").alias("final_status"), "approved")
    return (start.join(s1, "claim_id", "left").join(s2, "claim_id", "left")
            .select("claim_id", F.coalesce("submitted_status", "start_status").cast("int").alias("submitted_status"),
                    F.coalesce("final_status", "submitted_status", "start_status").cast("int").alias("final_status"),
                    "approved"))


def package_check_impact(spark: SparkSession, path: str) -> DataFrame:
    """What switching on package quantity checks would change for the checked claims."""
    return PV.package_check_impact(*_checked(spark, path))


def pay_batch_runs(spark: SparkSession, path: str, budget: Decimal = Decimal("20000.00"), now: dt.datetime = NOW,
                   run: str | None = None) -> DataFrame:
    """Pay the processed claims of every batch run from ``budget``; the same ``run`` name pays nothing twice."""
    t = tables(spark, path)
    return _step(spark, "pay_batch_runs", run, lambda: PAY.pay_batch_runs(t, budget, now))["result"]


# Intake -------------------------------------------------------------------------

def check_codes(spark: SparkSession, path: str) -> DataFrame:
    t, b = _batch(spark, path)
    return I.check_codes(b, t.claims)


def check_entries(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return I.check_entries(t, t.current_claims())


def check_restores(spark: SparkSession, path: str) -> DataFrame:
    return I.check_restores(tables(spark, path).claims)


def check_max_quantity(spark: SparkSession, path: str) -> DataFrame:
    return I.check_max_quantity(*_batch(spark, path))


def entry_amounts(spark: SparkSession, path: str) -> DataFrame:
    return I.entry_amounts(*_batch(spark, path))


def assign_codes(spark: SparkSession, path: str) -> DataFrame:
    t, b = _batch(spark, path)
    needing = b.filter(F.col("code").isNull() | (F.trim("code") == ""))
    return I.assign_codes(t.claims, needing)


# Workflow -----------------------------------------------------------------------

def flag_frequent_visits(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return W.flag_frequent_visits(t.current_claims(), t.check_ins)


def flag_high_amounts(spark: SparkSession, path: str) -> DataFrame:
    return W.flag_high_amounts(tables(spark, path).current_claims())


def mark_claims(spark: SparkSession, path: str, now: dt.datetime = NOW, run: str | None = None) -> DataFrame:
    t = tables(spark, path)
    marks = W.review_selection(t.current_claims())
    return _step(spark, "mark_claims", run, lambda: W.mark_claims(t, marks, now))["result"]


def audit_links(spark: SparkSession, path: str) -> DataFrame:
    return W.audit_links(tables(spark, path).claims)


def snapshot_history(spark: SparkSession, path: str, now: dt.datetime = NOW, run: str | None = None) -> DataFrame:
    t = tables(spark, path)

    def compute():
        claims, lines = V.snapshot_history(t.claims, t.claim_lines, t.current_claims((4,)), now)
        return {"claims": claims, "claim_lines": lines, "result": V.history_report(claims, lines)}

    return _step(spark, "snapshot_history", run, compute)["result"]


# Reports ------------------------------------------------------------------------

def claims_overview(spark: SparkSession, path: str, start: dt.date = dt.date(2024, 1, 1),
                    end: dt.date = dt.date(2024, 3, 31)) -> DataFrame:
    return R.claims_overview(tables(spark, path), start, end)


def claims_overview_footer(spark: SparkSession, path: str, start: dt.date = dt.date(2024, 1, 1),
                           end: dt.date = dt.date(2024, 3, 31)) -> DataFrame:
    t = tables(spark, path)
    return R.overview_footer(t, R.overview_claims(t, start, end), R.claims_overview(t, start, end))


def claim_history(spark: SparkSession, path: str, start: dt.date = dt.date(2021, 1, 1),
                  end: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    t = tables(spark, path)
    return R.claim_history(t, R.busiest_member(t), start, end)


def referral_report(spark: SparkSession, path: str, start: dt.date = dt.date(2024, 1, 1),
                    end: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    return R.referral_report(tables(spark, path), start, end)


def operational_indicators(spark: SparkSession, path: str, year: int = 2024) -> DataFrame:
    return R.operational_indicators(tables(spark, path), year)


def search_officers(spark: SparkSession, path: str, text: str = "an") -> DataFrame:
    """Current enrolment officers whose code or names contain ``text``."""
    return Q.search_officers(tables(spark, path).current("officers"), text).select(
        "officer_id", "code", "last_name", "other_names", "phone")


def feedback_prompts(spark: SparkSession, path: str, now: dt.datetime = NOW) -> DataFrame:
    """The officer to ask for feedback on each claim selected for it."""
    t = tables(spark, path)
    selected = t.current_claims().filter(F.col("feedback_status") == 4)
    return W.feedback_prompts(t, selected, t.officers, t.officer_villages, now)


# Sources, sinks and streams -----------------------------------------------------

def load_claim_tables(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    out = out or work_dir(spark, "load_claim_tables")
    return CLEAN.load_claim_tables(spark, path, out)


def claim_statements(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    out = out or work_dir(spark, "claim_statements")
    st = EX.claim_statements(tables(spark, path))
    st.write.mode("overwrite").json(out)
    return spark.read.schema(st.schema).json(out)


def export_claim_xml(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    out = out or work_dir(spark, "export_claim_xml")
    t = tables(spark, path)
    return EX.export_claim_xml(t, t.current_claims(), out)


def ingest_attachments(spark: SparkSession, path: str, now: dt.datetime = NOW,
                       allowed_domains: tuple[str, ...] = ("clinic-net.test",), out: str | None = None) -> DataFrame:
    out = out or work_dir(spark, "ingest_attachments")
    t = tables(spark, path)
    judged = ATT.ingest_attachments(t.claim_attachments, t.claims, now, list(allowed_domains))
    judged.write.mode("overwrite").parquet(f"{out}/judged")
    done = spark.read.parquet(f"{out}/judged")
    files = done.filter("accepted AND storage_key IS NOT NULL").withColumn(
        "day", F.lit(now.strftime("%Y/%m/%d")))
    files.select("storage_key", "claim_id", "attachment_id", "payload", "day").write.mode("overwrite") \
        .partitionBy("day").parquet(f"{out}/files")
    return done.select("attachment_id", "accepted", "reason", "bytes", "storage_key")


def store_attachment_files(spark: SparkSession, path: str, now: dt.datetime = NOW, root: str | None = None) -> DataFrame:
    """Move attached documents into files below ``root``, and describe the files as read back."""
    out = work_dir(spark, "store_attachment_files")
    attachments = tables(spark, path).claim_attachments
    return run_step(spark, f"{out}/rows", lambda: ATT.store_attachment_files(attachments, root or f"{out}/files", now))["result"]


def export_attachments(spark: SparkSession, path: str) -> DataFrame:
    return ATT.export_attachments(tables(spark, path).claim_attachments)


def publish_indicators(spark: SparkSession, path: str, as_of: dt.date = AS_OF, out: str | None = None) -> DataFrame:
    out = out or work_dir(spark, "indicators", "published")
    return PUB.publish_indicators(tables(spark, path), out, as_of)


def stream_visit_counts(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    out = out or work_dir(spark, "stream_visit_counts")
    return ST.run_visit_counts(spark, f"{path}/check_ins*.parquet", out, f"{out}/_checkpoint")


def stream_check_in_flags(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    out = out or work_dir(spark, "stream_check_in_flags")
    claims = tables(spark, path).current_claims((19, 20))
    return ST.run_check_in_flags(spark, f"{path}/check_ins*.parquet", claims, out, f"{out}/_checkpoint")


def merge_claim_versions(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    out = out or work_dir(spark, "merge_claim_versions")
    return CV.merge_claim_versions(spark, f"{path}/claims*.parquet", out, f"{out}/_checkpoint")


# Money reports -----------------------------------------------------------------

def reconcile_claims(spark: SparkSession, path: str) -> DataFrame:
    return FIN.reconcile_claims(tables(spark, path))


def claim_to_premium_ratio(spark: SparkSession, path: str) -> DataFrame:
    return FIN.claim_to_premium_ratio(tables(spark, path))


def claims_development(spark: SparkSession, path: str, first: dt.date = dt.date(2021, 1, 1),
                       last: dt.date = dt.date(2024, 12, 31), until: dt.date = dt.date(2025, 12, 1)) -> DataFrame:
    return FIN.claims_development(tables(spark, path), first, last, until)


def facility_cost_index(spark: SparkSession, path: str) -> DataFrame:
    return FIN.facility_cost_index(tables(spark, path))


def remaining_cover(spark: SparkSession, path: str, day: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    return FIN.remaining_cover(tables(spark, path), day)


# Oversight ---------------------------------------------------------------------

def double_billing(spark: SparkSession, path: str) -> DataFrame:
    return OV.double_billing(tables(spark, path))


def readmissions(spark: SparkSession, path: str) -> DataFrame:
    return OV.readmissions(tables(spark, path))


def processing_backlog(spark: SparkSession, path: str, first: dt.date = dt.date(2021, 1, 1),
                       last: dt.date = dt.date(2025, 12, 1)) -> DataFrame:
    return OV.processing_backlog(tables(spark, path), first, last)


def disease_alerts(spark: SparkSession, path: str, first: dt.date = dt.date(2021, 3, 1)) -> DataFrame:
    return OV.disease_alerts(tables(spark, path), first)


def rejection_risk(spark: SparkSession, path: str, held_out_from: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    return RISK.rejection_risk(tables(spark, path), held_out_from)
