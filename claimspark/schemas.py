"""Declared schemas of the twelve claim tables.

Tables are always read with these schemas, never inferred. Money is
decimal(18,2); timestamps carry no time zone. Versioned tables carry
``validity_from``, ``validity_to`` (NULL for the current row) and, except for
attachments, ``legacy_id`` (on a closed copy: the id of the live row).
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

TABLE_DDL: dict[str, str] = {
    "claims": (
        "claim_id BIGINT,uuid STRING,code STRING,member_id BIGINT,facility_id BIGINT,admin_id BIGINT,"
        "status INT,category STRING,date_from DATE,date_to DATE,date_claimed DATE,date_processed DATE,"
        "icd_id BIGINT,icd_1_id BIGINT,icd_2_id BIGINT,icd_3_id BIGINT,icd_4_id BIGINT,visit_type STRING,"
        "care_type STRING,claimed DECIMAL(18,2),approved DECIMAL(18,2),reinsured DECIMAL(18,2),"
        "valuated DECIMAL(18,2),remunerated DECIMAL(18,2),review_status INT,feedback_status INT,"
        "approval_status INT,rejection_reason INT,feedback_available BOOLEAN,pre_authorization BOOLEAN,"
        "restore_id BIGINT,batch_run_id BIGINT,refer_from_id BIGINT,refer_to_id BIGINT,referral_date DATE,"
        "follow_up_issued_date DATE,submit_stamp TIMESTAMP_NTZ,process_stamp TIMESTAMP_NTZ,"
        "guarantee_id STRING,explanation STRING,adjustment STRING,rejection_note STRING,"
        "patient_condition STRING,referral_code STRING,referral_reason STRING,json_ext STRING,"
        "validity_from TIMESTAMP_NTZ,validity_to TIMESTAMP_NTZ,legacy_id BIGINT"
    ),
    "claim_lines": (
        "line_id BIGINT,kind STRING,claim_id BIGINT,catalog_id BIGINT,status INT,rejection_reason INT,"
        "product_id BIGINT,policy_id BIGINT,availability BOOLEAN,qty_provided DECIMAL(18,2),"
        "qty_approved DECIMAL(18,2),price_asked DECIMAL(18,2),price_adjusted DECIMAL(18,2),"
        "price_approved DECIMAL(18,2),price_valuated DECIMAL(18,2),limitation STRING,"
        "limitation_value DECIMAL(18,2),price_origin STRING,remunerated_amount DECIMAL(18,2),"
        "deductible_amount DECIMAL(18,2),exceed_ceiling_amount DECIMAL(18,2),"
        "exceed_ceiling_amount_category DECIMAL(18,2),explanation STRING,justification STRING,"
        "lab_result STRING,specimen_type STRING,collection_date DATE,result_date DATE,"
        "components ARRAY<STRUCT<component_id: BIGINT, kind: STRING, catalog_id: BIGINT, qty_provided: INT, "
        "qty_displayed: INT, price_asked: DECIMAL(18,2)>>,"
        "validity_from TIMESTAMP_NTZ,validity_to TIMESTAMP_NTZ,legacy_id BIGINT"
    ),
    "ledger": (
        "ledger_id BIGINT,policy_id BIGINT,member_id BIGINT,claim_id BIGINT,ded_g DECIMAL(18,2),"
        "ded_op DECIMAL(18,2),ded_ip DECIMAL(18,2),rem_g DECIMAL(18,2),rem_op DECIMAL(18,2),"
        "rem_ip DECIMAL(18,2),rem_consult DECIMAL(18,2),rem_surgery DECIMAL(18,2),"
        "rem_delivery DECIMAL(18,2),rem_hospitalization DECIMAL(18,2),rem_antenatal DECIMAL(18,2),"
        "validity_from TIMESTAMP_NTZ,validity_to TIMESTAMP_NTZ,legacy_id BIGINT"
    ),
    "insurees": (
        "member_id BIGINT,number STRING,last_name STRING,other_names STRING,dob DATE,gender STRING,"
        "family_id BIGINT,is_head BOOLEAN,village_id BIGINT,family_location_id BIGINT,facility_id BIGINT,"
        "status STRING,validity_from TIMESTAMP_NTZ,validity_to TIMESTAMP_NTZ,legacy_id BIGINT"
    ),
    "policies": (
        "policy_id BIGINT,family_id BIGINT,product_id BIGINT,status INT,stage STRING,enroll_date DATE,"
        "start_date DATE,effective_date DATE,expiry_date DATE,value DECIMAL(18,2),"
        "validity_from TIMESTAMP_NTZ,validity_to TIMESTAMP_NTZ,legacy_id BIGINT"
    ),
    "insuree_policies": (
        "insuree_policy_id BIGINT,member_id BIGINT,policy_id BIGINT,enrollment_date DATE,"
        "effective_date DATE,expiry_date DATE,validity_from TIMESTAMP_NTZ,validity_to TIMESTAMP_NTZ,"
        "legacy_id BIGINT"
    ),
    "products": (
        "product_id BIGINT,code STRING,name STRING,date_from DATE,date_to DATE,"
        "ceiling_interpretation STRING,threshold INT,ded_treatment DECIMAL(18,2),ded_insuree DECIMAL(18,2),"
        "ded_policy DECIMAL(18,2),ded_ip_treatment DECIMAL(18,2),ded_ip_insuree DECIMAL(18,2),"
        "ded_ip_policy DECIMAL(18,2),ded_op_treatment DECIMAL(18,2),ded_op_insuree DECIMAL(18,2),"
        "ded_op_policy DECIMAL(18,2),max_treatment DECIMAL(18,2),max_insuree DECIMAL(18,2),"
        "max_policy DECIMAL(18,2),max_ip_treatment DECIMAL(18,2),max_ip_insuree DECIMAL(18,2),"
        "max_ip_policy DECIMAL(18,2),max_op_treatment DECIMAL(18,2),max_op_insuree DECIMAL(18,2),"
        "max_op_policy DECIMAL(18,2),max_policy_extra_member DECIMAL(18,2),"
        "max_ceiling_policy DECIMAL(18,2),max_policy_extra_member_ip DECIMAL(18,2),"
        "max_ceiling_policy_ip DECIMAL(18,2),max_policy_extra_member_op DECIMAL(18,2),"
        "max_ceiling_policy_op DECIMAL(18,2),max_amount_surgery DECIMAL(18,2),"
        "max_amount_delivery DECIMAL(18,2),max_amount_antenatal DECIMAL(18,2),"
        "max_amount_hospitalization DECIMAL(18,2),max_amount_consultation DECIMAL(18,2),"
        "max_no_consultation INT,max_no_surgery INT,max_no_delivery INT,max_no_antenatal INT,"
        "max_no_hospitalization INT,max_no_visits INT,validity_from TIMESTAMP_NTZ,"
        "validity_to TIMESTAMP_NTZ,legacy_id BIGINT,"
        "benefits ARRAY<STRUCT<benefit_id: BIGINT, kind: STRING, catalog_id: BIGINT, price_origin: STRING, "
        "limitation_type: STRING, limit_adult: DECIMAL(18,2), limit_child: DECIMAL(18,2), "
        "limitation_type_r: STRING, limit_adult_r: DECIMAL(18,2), limit_child_r: DECIMAL(18,2), "
        "limitation_type_e: STRING, limit_adult_e: DECIMAL(18,2), limit_child_e: DECIMAL(18,2), "
        "limit_no_adult: INT, limit_no_child: INT, waiting_period_adult: INT, waiting_period_child: INT, "
        "ceiling_exclusion_adult: STRING, ceiling_exclusion_child: STRING, validity_from: TIMESTAMP_NTZ, "
        "validity_to: TIMESTAMP_NTZ>>"
    ),
    "billables": (
        "catalog_id BIGINT,kind STRING,code STRING,name STRING,type STRING,category STRING,"
        "price DECIMAL(18,2),care_type STRING,patient_category INT,frequency INT,"
        "maximum_amount DECIMAL(18,2),package_type STRING,manual_price BOOLEAN,"
        "parts ARRAY<STRUCT<kind: STRING, catalog_id: BIGINT, qty: INT>>,"
        "validity_from TIMESTAMP_NTZ,validity_to TIMESTAMP_NTZ,legacy_id BIGINT"
    ),
    "price_entries": (
        "price_id BIGINT,price_list_id BIGINT,kind STRING,catalog_id BIGINT,price_overrule DECIMAL(18,2),"
        "validity_from TIMESTAMP_NTZ,validity_to TIMESTAMP_NTZ,legacy_id BIGINT"
    ),
    "facilities": (
        "facility_id BIGINT,code STRING,name STRING,level STRING,care_type STRING,district_id BIGINT,"
        "district_name STRING,region_id BIGINT,region_name STRING,item_price_list_id BIGINT,"
        "service_price_list_id BIGINT,lab_price_list_id BIGINT,contract_end_date DATE,"
        "validity_from TIMESTAMP_NTZ,validity_to TIMESTAMP_NTZ,legacy_id BIGINT"
    ),
    "check_ins": (
        "check_in_id BIGINT,member_id BIGINT,facility_id BIGINT,check_in_at TIMESTAMP_NTZ,"
        "received_at TIMESTAMP_NTZ,channel STRING"
    ),
    "claim_attachments": (
        "attachment_id STRING,claim_id BIGINT,general_type STRING,type_id BIGINT,type STRING,title STRING,"
        "date DATE,filename STRING,mime STRING,url STRING,document STRING,"
        "validity_from TIMESTAMP_NTZ,validity_to TIMESTAMP_NTZ"
    ),
}

# Enrolment officers and the villages they serve, kept beside the claim tables.
OFFICER_DDL: dict[str, str] = {
    "officers": (
        "officer_id BIGINT,code STRING,last_name STRING,other_names STRING,phone STRING,"
        "validity_from TIMESTAMP_NTZ,validity_to TIMESTAMP_NTZ,legacy_id BIGINT"
    ),
    "officer_villages": "officer_village_id BIGINT,officer_id BIGINT,location_id BIGINT",
}

# Tables whose size stays bounded as the claim volume grows (catalogue,
# price lists, plans, facilities). Only these are ever broadcast.
FIXED_TABLES = ("products", "billables", "price_entries", "facilities", "officers", "officer_villages")

# Extra tables the engine writes besides those it reads.
LEDGER_COLUMNS = [
    "ledger_id", "policy_id", "member_id", "claim_id", "ded_g", "ded_op", "ded_ip", "rem_g", "rem_op",
    "rem_ip", "rem_consult", "rem_surgery", "rem_delivery", "rem_hospitalization", "rem_antenatal",
    "validity_from", "validity_to", "legacy_id",
]

RETURNS_DDL = (
    "return_id BIGINT,claim_id BIGINT,returned_at TIMESTAMP_NTZ,return_type INT,predefined_reason INT,"
    "reason STRING"
)

FEEDBACK_DDL = (
    "feedback_id BIGINT,claim_id BIGINT,officer_id BIGINT,assessment INT,feedback_date TIMESTAMP_NTZ,"
    "care_rendered BOOLEAN,payment_asked BOOLEAN,drug_prescribed BOOLEAN,drug_received BOOLEAN,"
    "validity_from TIMESTAMP_NTZ,validity_to TIMESTAMP_NTZ,legacy_id BIGINT"
)

PROMPTS_DDL = (
    "prompt_id BIGINT,claim_id BIGINT,officer_id BIGINT,phone STRING,prompt_date DATE,"
    "validity_from TIMESTAMP_NTZ,validity_to TIMESTAMP_NTZ,legacy_id BIGINT"
)


def struct_of(table: str) -> T.StructType:
    """The declared StructType of a table."""
    return T.StructType.fromDDL(TABLE_DDL[table])
