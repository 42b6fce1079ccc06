"""Claim search: filters, row scope, status visibility, paging and lookups.

Filters on child tables (lines, attachments, members, facilities) are
semi-joins on current rows, so a claim is returned once however many lines or
versions match.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimspark.functions.ranking import group_position
from claimspark.operators.versions import as_of_join
from claimspark.sources.tables import ClaimTables


@dataclass
class ClaimCriteria:
    """Search criteria, all ANDed. ``None`` leaves a criterion out."""

    status: int | None = None
    statuses: list[int] | None = None
    date_from: tuple[dt.date | None, dt.date | None] | None = None
    date_to: tuple[dt.date | None, dt.date | None] | None = None
    date_claimed: tuple[dt.date | None, dt.date | None] | None = None
    claimed: tuple[Decimal | str | None, Decimal | str | None] | None = None
    approved: tuple[Decimal | str | None, Decimal | str | None] | None = None
    visit_type: str | None = None
    care_type: str | None = None
    pre_authorization: bool | None = None
    patient_condition: str | None = None
    code: str | None = None
    code_match: str = "exact"          # exact, prefix, contains, exclude
    restored_only: bool = False
    icd_id: int | None = None
    admin_id: int | None = None
    facility_id: int | None = None
    member_id: int | None = None
    batch_run_id: int | None = None
    facility_levels: list[str] | None = None
    member_genders: list[str] | None = None
    has_lines: bool | None = None
    min_attachments: int | None = None
    extra: list = field(default_factory=list)


def _between(c: str, bounds) -> F.Column:
    lo, hi = bounds
    cond = F.col(c).isNotNull()
    if lo is not None:
        cond = cond & (F.col(c) >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col(c) <= F.lit(hi))
    return cond


def filter_claims(t: ClaimTables, criteria: ClaimCriteria, claims: DataFrame | None = None) -> DataFrame:
    """Current claims matching every criterion; a NULL in a filtered column fails it."""
    c = criteria
    df = claims if claims is not None else t.current_claims()
    conds = []
    if c.status is not None:
        conds.append(F.col("status") == c.status)
    if c.statuses:
        conds.append(F.col("status").isin(c.statuses))
    for name in ("date_from", "date_to", "date_claimed"):
        if getattr(c, name) is not None:
            conds.append(_between(name, getattr(c, name)))
    for name in ("claimed", "approved"):
        b = getattr(c, name)
        if b is not None:
            conds.append(_between(name, tuple(None if x is None else Decimal(str(x)) for x in b)))
    for name in ("visit_type", "care_type", "pre_authorization", "patient_condition", "icd_id", "admin_id",
                 "facility_id", "member_id", "batch_run_id"):
        v = getattr(c, name)
        if v is not None:
            conds.append(F.col(name) == F.lit(v))
    if c.code is not None:
        code = F.lower(F.trim(F.col("code")))
        text = c.code.strip().lower()
        conds.append({
            "exact": F.col("code") == c.code,
            "prefix": code.startswith(text),
            "contains": code.contains(text),
            "exclude": ~code.contains(text),
        }[c.code_match] & F.col("code").isNotNull())
    if c.restored_only:
        conds.append(F.col("restore_id").isNotNull())
    conds.extend(c.extra)
    for cond in conds:
        df = df.filter(cond)
    if c.facility_levels:
        fac = t.small("facilities", t.current("facilities").filter(F.col("level").isin(c.facility_levels)).select("facility_id"))
        df = df.join(fac, "facility_id", "left_semi")
    if c.member_genders:
        mem = t.current("insurees").filter(F.col("gender").isin(c.member_genders)).select("member_id")
        df = df.join(mem, "member_id", "left_semi")
    if c.has_lines is not None:
        lines = t.current("claim_lines").select("claim_id")
        df = df.join(lines, "claim_id", "left_semi" if c.has_lines else "left_anti")
    if c.min_attachments is not None:
        att = t.claim_attachments.groupBy("claim_id").count().filter(F.col("count") >= c.min_attachments)
        df = df.join(att.select("claim_id"), "claim_id", "left_semi")
    return df


@dataclass
class Viewer:
    """Who is looking: ``anonymous``, ``facility``, ``district`` or ``technical``."""

    kind: str
    facility_id: int | None = None
    districts: DataFrame | None = None   # grants: one column district_id


def scope_claims(t: ClaimTables, viewer: Viewer, claims: DataFrame | None = None) -> DataFrame:
    """Restrict claims to what a viewer may see.

    Anonymous sees nothing, a facility user that facility, a technical user
    everything, others the current facilities of their granted districts.
    """
    df = claims if claims is not None else t.current_claims()
    if viewer.kind == "technical":
        return df
    if viewer.kind == "facility":
        return df.filter(F.col("facility_id") == F.lit(viewer.facility_id))
    if viewer.kind == "district" and viewer.districts is not None:
        fac = t.current("facilities").join(viewer.districts.select("district_id").distinct(), "district_id",
                                           "left_semi").select("facility_id")
        return df.join(t.small("facilities", fac), "facility_id", "left_semi")
    return df.limit(0)


def scope_by_claim(t: ClaimTables, viewer: Viewer, rows: DataFrame) -> DataFrame:
    """Those ``rows`` whose current claim (claim_id) the viewer may see: feedback, prompts, or requests to change claims.

    Rows of new claims, which bring their own facility_id, go through
    :func:`scope_claims` instead.
    """
    if viewer.kind == "technical":
        return rows
    return rows.join(scope_claims(t, viewer).select("claim_id"), "claim_id", "left_semi")


class StatusRequestError(ValueError):
    """A status request that the viewer's rights do not allow."""


REIMBURSED = 23


def visible_statuses(claims: DataFrame, rights: list[int], status: int | None = None,
                     statuses: list[int] | None = None) -> DataFrame:
    """Keep claims whose status the viewer may list.

    Requested statuses must all be permitted; reimbursed (23) has no right of
    its own, so it is never listed by default but always allowed on request.
    """
    if status is not None and statuses:
        raise StatusRequestError("give either one status or a list, not both")
    requested = [status] if status is not None else list(statuses or [])
    if requested:
        bad = [s for s in requested if s not in rights and s != REIMBURSED]
        if bad:
            raise StatusRequestError(f"statuses not permitted: {bad}")
        keep = requested
    else:
        keep = [s for s in rights if s != REIMBURSED]
    return claims.filter(F.col("status").isin(keep))


def claims_billing(t: ClaimTables, items: list[str] | None = None, services: list[str] | None = None,
                   labs: list[str] | None = None, claims: DataFrame | None = None) -> DataFrame:
    """Claims with a current line for any listed code of each kind given (OR within, AND across)."""
    df = claims if claims is not None else t.current_claims()
    lines = t.current("claim_lines").select("claim_id", "kind", "catalog_id")
    for kind, entry_kind, codes in (("item", "item", items), ("service", "service", services),
                                    ("lab", "service", labs)):
        if not codes:
            continue
        entries = t.small("billables", t.current("billables").filter((F.col("kind") == entry_kind) & F.col("code").isin(codes))
                        .select("catalog_id"))
        hit = lines.filter(F.col("kind") == kind).join(entries, "catalog_id", "left_semi").select("claim_id")
        df = df.join(hit, "claim_id", "left_semi")
    return df


def claims_by_attachment(t: ClaimTables, mode: int = 0, claims: DataFrame | None = None) -> DataFrame:
    """Claims flagged ``has_attachments``; mode 1 keeps those with, 2 those without, 0 all."""
    df = claims if claims is not None else t.current_claims()
    att = t.current("claim_attachments").select("claim_id").distinct().withColumn("has_attachments", F.lit(True))
    out = df.join(att, "claim_id", "left").withColumn("has_attachments",
                                                      F.coalesce("has_attachments", F.lit(False)))
    if mode == 1:
        return out.filter("has_attachments")
    if mode == 2:
        return out.filter(~F.col("has_attachments"))
    return out


_NUMERIC = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def _leaves(fragment, path="$"):
    if isinstance(fragment, dict):
        for k, v in fragment.items():
            yield from _leaves(v, f"{path}['{k}']" if not str(k).isidentifier() else f"{path}.{k}")
    else:
        yield path, fragment


def json_contains(c: str | F.Column, fragment: dict) -> F.Column:
    """The JSON text in ``c`` is an object holding every key path of ``fragment`` with an equal value.

    Values compare by JSON type: the string "2" is not the number 2.
    NULL or unparsable text never matches.
    """
    v = F.try_parse_json(F.col(c) if isinstance(c, str) else c)
    cond = F.startswith(F.schema_of_variant(v), F.lit("OBJECT"))
    for path, value in _leaves(fragment):
        sub = F.try_variant_get(v, path, "variant")
        kind = F.schema_of_variant(sub)
        if isinstance(value, bool):
            cond = cond & (kind == "BOOLEAN") & (F.try_variant_get(v, path, "boolean") == F.lit(value))
        elif isinstance(value, (int, float, Decimal)):
            is_num = kind.isin(*_NUMERIC) | F.startswith(kind, F.lit("DECIMAL"))
            cond = cond & is_num & (F.try_variant_get(v, path, "decimal(38,10)") == F.lit(Decimal(str(value))))
        elif isinstance(value, str):
            cond = cond & (kind == "STRING") & (F.try_variant_get(v, path, "string") == F.lit(value))
        elif value is None:
            cond = cond & (kind == "NULL")
        else:
            cond = cond & (F.to_json(sub) == F.lit(json.dumps(value, separators=(",", ":"))))
    return F.coalesce(cond, F.lit(False))


def claims_matching_json(claims: DataFrame, fragment: dict) -> DataFrame:
    """Claims whose extension JSON contains ``fragment``."""
    return claims.filter(json_contains("json_ext", fragment))


def diagnosis_outliers(claims: DataFrame, pct: float, as_of: dt.date, keep_absent: bool = False) -> DataFrame:
    """Claims whose claimed amount exceeds (1 + pct/100) x the recent average approved of their diagnosis.

    The average is per ``icd_id`` over claims with ``date_claimed`` in the
    year before ``as_of``. The comparison is cross-multiplied in decimals, so
    no rounding of the average decides a match. ``pct`` 0 turns the search
    off (every claim is kept).
    """
    if not pct:
        return claims.withColumn("avg_approved", F.lit(None).cast("double"))
    since = F.add_months(F.lit(as_of), -12)
    recent = (
        claims.filter(F.col("date_claimed") > since)
        .groupBy("icd_id")
        .agg(F.sum("approved").alias("_sum"), F.count("approved").alias("_n"))
        .filter(F.col("_n") > 0)
    )
    how = "left" if keep_absent else "inner"
    out = claims.join(recent, "icd_id", how)
    factor = F.lit(Decimal(str(100 + pct)))
    cond = (F.col("claimed") * F.col("_n") * F.lit(100)) > (factor * F.col("_sum"))
    if keep_absent:
        cond = cond | F.col("_n").isNull()
    return (out.filter(F.col("claimed").isNotNull() & cond)
            .withColumn("avg_approved", (F.col("_sum") / F.col("_n")).cast("double")).drop("_sum", "_n"))


def sort_columns(order_by: list[str]) -> list[F.Column]:
    """``field`` ascends and ``-field`` descends; NULLs sort last either way."""
    cols = []
    for key in order_by:
        if key.startswith("-"):
            cols.append(F.col(key[1:]).desc_nulls_last())
        else:
            cols.append(F.col(key).asc_nulls_last())
    return cols


def page_claims(claims: DataFrame, order_by: list[str], first: int, offset: int = 0,
                id_col: str = "claim_id") -> DataFrame:
    """One page of a multi-key sort with its 1-based positions and the total count.

    The id is appended as a final tie-break. The page is a top-(offset+first)
    per partition merged on the driver side of the plan, never a global sort
    of all claims.
    """
    keys = list(order_by) + ([id_col] if id_col not in [k.lstrip("-") for k in order_by] else [])
    order = sort_columns(keys)
    page = claims.orderBy(*order).offset(offset).limit(first)
    w = Window.orderBy(*order)
    page = page.withColumn("position", (F.row_number().over(w) + F.lit(offset)).cast("bigint"))
    total = claims.agg(F.count(F.lit(1)).alias("total")).withColumn("_one", F.lit(1))
    return page.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one").drop("_one")


def claim_details(t: ClaimTables, ids: DataFrame | None = None, returns: DataFrame | None = None,
                  runs: DataFrame | None = None) -> DataFrame:
    """Claims with member, facility, current line count and current attachment count.

    With ``returns``, the rows that returning claims wrote, ``return_history``
    lists a claim's returns, oldest first, with all their columns; it is
    empty for a claim never returned. With ``runs`` (claim_id, run_id,
    status), ``first_run`` is the smallest run_id in status 0, if any.
    """
    claims = t.current_claims()
    if ids is not None:
        claims = claims.join(ids, [c for c in ids.columns if c in ("claim_id", "uuid")], "left_semi")
    members = t.current("insurees").select(
        "member_id", F.col("number").alias("member_number"),
        F.concat_ws(" ", "other_names", "last_name").alias("member_name"))
    facilities = t.small("facilities", t.current("facilities").select(
        "facility_id", F.col("code").alias("facility_code"), F.col("name").alias("facility_name")))
    lines = t.current_lines().groupBy("claim_id").agg(F.count(F.lit(1)).alias("lines"))
    att = t.current("claim_attachments").groupBy("claim_id").agg(F.count(F.lit(1)).alias("attachments"))
    details = (
        claims.select("claim_id", "uuid", "member_id", "facility_id")
        .join(members, "member_id", "left").join(facilities, "facility_id", "left")
        .join(lines, "claim_id", "left").join(att, "claim_id", "left")
        .select("claim_id", "uuid", "member_number", "member_name", "facility_code", "facility_name",
                F.coalesce("lines", F.lit(0)).alias("lines"),
                F.coalesce("attachments", F.lit(0)).alias("attachments"))
    )
    if returns is not None:
        entry = F.struct("returned_at", *[c for c in returns.columns if c not in ("claim_id", "returned_at")])
        past = returns.groupBy("claim_id").agg(F.array_sort(F.collect_list(entry)).alias("return_history"))
        details = details.join(past, "claim_id", "left").withColumn(
            "return_history", F.coalesce("return_history", F.array().cast(past.schema["return_history"].dataType)))
    if runs is not None:
        details = details.join(runs.where("status = 0").groupBy("claim_id").agg(F.min("run_id").alias("first_run")), "claim_id", "left")
    return details


def same_diagnosis_claims(t: ClaimTables, probes: DataFrame) -> DataFrame:
    """For each (member number, diagnosis) probe, the member's claims with that diagnosis in date order.

    ``rank`` counts from 1 by date claimed then id; ``is_latest`` marks the
    last. Ranks come from range partitions and the latest rank from a
    per-probe count, so no probe group is buffered whole in one task.
    """
    numbers = t.current("insurees").select("member_id", "number")
    hits = (
        t.current_claims().select("claim_id", "member_id", "icd_id", "date_claimed")
        .join(numbers, "member_id")
        .join(probes.select("number", "icd_id").distinct(), ["number", "icd_id"], "left_semi")
    )
    ranked = group_position(hits, ["number", "icd_id"], [F.col("date_claimed"), F.col("claim_id")], "rank")
    last = hits.groupBy("number", "icd_id").agg(F.count(F.lit(1)).alias("_n"))
    return ranked.join(last, ["number", "icd_id"]).select(
        "number", "icd_id", "claim_id", F.col("rank").cast("int").alias("rank"),
        (F.col("rank") == F.col("_n")).alias("is_latest"))


def lookup_members(t: ClaimTables, probes: DataFrame) -> DataFrame:
    """Display name and home facility for (number, date) probes.

    The name comes from the current row with that number ('' when none); the
    facility from the member version valid on the date (see
    :func:`claimspark.operators.versions.as_of_join`).
    """
    cur = (t.current("insurees").groupBy("number")
           .agg(F.min(F.struct("member_id", "other_names", "last_name")).alias("_m"))
           .select("number", F.col("_m.member_id").alias("member_id"),
                   F.concat_ws(" ", "_m.other_names", "_m.last_name").alias("full_name")))
    p = probes.select("number", "date").distinct().join(cur, "number", "left")
    p = p.withColumn("_pid", F.concat_ws("|", "number", F.col("date").cast("string")))
    joined = as_of_join(p.filter(F.col("member_id").isNotNull()), "member_id", "date", t.insurees,
                        "member_id", ["facility_id"], fact_id="_pid")
    return p.join(joined.select("_pid", "facility_id"), "_pid", "left").select(
        "number", "date", F.coalesce("full_name", F.lit("")).alias("full_name"), "facility_id")


def search_officers(officers: DataFrame, text: str) -> DataFrame:
    """Officers whose code, last name or other names contain ``text``, ignoring case."""
    needle = text.lower()
    return officers.filter(F.lower("code").contains(needle) | F.lower("last_name").contains(needle)
                           | F.lower("other_names").contains(needle))


@dataclass
class AttachmentCriteria:
    general_type: str | None = None
    type_id: int | None = None
    title_contains: str | None = None
    date: tuple[dt.date | None, dt.date | None] | None = None
    filename: str | None = None
    mime: str | None = None
    url: str | None = None
    claim: ClaimCriteria | None = None


def search_attachments(t: ClaimTables, c: AttachmentCriteria) -> DataFrame:
    """Current attachments matching the criteria, including filters on their (current) claim."""
    df = t.current("claim_attachments")
    if c.general_type is not None:
        df = df.filter(F.col("general_type") == c.general_type)
    if c.type_id is not None:
        df = df.filter(F.col("type_id") == c.type_id)
    if c.title_contains is not None:
        df = df.filter(F.lower("title").contains(c.title_contains.lower()))
    if c.date is not None:
        df = df.filter(_between("date", c.date))
    for name in ("filename", "mime", "url"):
        if getattr(c, name) is not None:
            df = df.filter(F.col(name) == getattr(c, name))
    claims = filter_claims(t, c.claim or ClaimCriteria())
    return df.join(claims.select("claim_id"), "claim_id", "left_semi")
