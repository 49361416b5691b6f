"""Declared schemas of the mart's inputs and the shared output types.

Every input is read with the schema below instead of letting Spark infer it,
so that a changed upstream type fails the read rather than the arithmetic.
Keys are ``bigint``, money ``decimal(18,4)``, percentages ``decimal(5,2)``
and timestamps carry no time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)
MONEY_SUM = T.DecimalType(28, 4)
PERCENT = T.DecimalType(5, 2)
RATIO = T.DecimalType(18, 10)

INPUT_SCHEMAS: dict[str, str] = {
    "payout_lines": (
        "distributionkey bigint, distributioncodegroupcode int, distributioncode string, "
        "processkey bigint, reportkey bigint, reportrowkey bigint, iceworkkey bigint, "
        "iceipbasekey bigint, iceipnamekey bigint, commisiontype smallint, societycode string, "
        "usagereportsocietycode string, helpsocietycode string, selectiontype string, "
        "localprodkey bigint, caecode string, typeofright string, workkey bigint, usagekey bigint, "
        "car int, currency string, numberofuses int, shareprc decimal(5,2), "
        "amount decimal(18,4), deductamount decimal(18,4), load_year int"
    ),
    "reserved_lines": (
        "distributionkey bigint, distributioncodegroupcode int, distributioncode string, "
        "processkey bigint, reportkey bigint, reportrowkey bigint, iceworkkey bigint, "
        "approvedfordistribution smallint, resstatus smallint, workkey bigint, usagekey bigint, "
        "settledtimestp timestamp_ntz, reservedshare decimal(5,2), reservedamount decimal(18,4), "
        "load_year int"
    ),
    "processes": (
        "processkey bigint, distributionkey bigint, distributionareacode string, "
        "distributioncodegroup int, distributioncodegroupdescriptionswe string, "
        "distributioncodegroupfromdate date, distributioncodegrouptodate date, "
        "distributionphase string, distributionstatus string, distcomment string, "
        "commissions array<struct<commissionpercent: decimal(5,2), commtype: smallint>>, "
        "selectedprocesskeys array<bigint>, load_year int"
    ),
    "deductions": (
        "processkey bigint, typeofright string, deducttype int, deductamount decimal(18,4), "
        "load_year int"
    ),
    "report_rows": (
        "processkey bigint, reportkey bigint, reportrowkey bigint, countryofuse string, "
        "dateofuse timestamp_ntz, selecttype string, distributionkey bigint, localprodkey bigint, "
        "productionname string, totalmusicduration int, "
        "works array<struct<workkey: bigint, duration: int>>, load_year int"
    ),
    "work_versions": (
        "iceworkkey bigint, distributionkey bigint, worktitle string, workduration string, "
        "iceworkkeyorig bigint, worktitleoriginal string, "
        "attributes array<struct<localattributetype: int, localattributevalue: string>>"
    ),
    "holder_versions": (
        "iceipbasekey bigint, distributionkey bigint, ipbfirstname string, ipbname string, "
        "dateofdeath timestamp_ntz, localsocietyaffnbr string, "
        "names array<struct<iceipnamekey: bigint, ipifirstname: string, ipiname: string, "
        "ipinamenbr: bigint>>"
    ),
    "members": (
        "mdmdnr bigint, mdmdty string, mdnamn string, mdfnmn string, mdopnr bigint, "
        "mdmedb string, crtdte int, mdafdt int, mdatdt int, mdaudt int, mdmdst string, "
        "mdstdt int, mdsokd string, mdsodt int, mdstav string, mdknkd string, mdspkd string, "
        "mdsbyt string, mdstop string, "
        "addresses array<struct<adadnr: bigint, adadtp: string, asort: string, asponr: string, "
        "auland: string>>"
    ),
    "legacy_lines": (
        "distributionkey bigint, distributionareacode string, distributioncode string, "
        "processkey bigint, reportkey bigint, reportrowkey bigint, societycode string, "
        "usagereportsocietycode string, caecode string, workkey bigint, usagekey bigint, "
        "numberofuses int, workduration int, shareprc decimal(5,2), mandateid bigint, "
        "amount decimal(18,4), ipkey bigint"
    ),
    "legacy_holder_refs": "veikey bigint, vetkey bigint, vecaen bigint",
    "work_refs": "workkey bigint, reference string, reftype string, refseqnbr int",
    "code_lists": (
        "listname string, code string, parentcode string, description string, "
        "description2 string"
    ),
    "distributions": (
        "distributionkey bigint, partner smallint, description string, "
        "distributiondate timestamp_ntz, status string, stage string, disteventkey bigint, "
        "disteventdesc string, disteventorderdate date"
    ),
    "legacy_distributions": (
        "distributionkey bigint, distributioncodegroupdescriptionswe string, distributiondate int"
    ),
    "legacy_processes": (
        "processkey bigint, distributionkey bigint, distributioncodegroupdescriptionswe string, "
        "distributioncodegroupfromdate date, distributioncodegrouptodate date, "
        "distributionphase string, distributionstatus string"
    ),
    "mandates": (
        "mandateid bigint, mandatename string, mandaterights string, typeofrule string, "
        "ruleprio int, allwriters string, inclwriter string"
    ),
}


def input_schema(name: str) -> T.StructType:
    """The declared ``StructType`` of input table ``name``."""
    return T._parse_datatype_string(INPUT_SCHEMAS[name])


# Shape shared by the current payout fact and the conformed legacy fact.
PAYOUT_FACT_COLUMNS: list[tuple[str, str]] = [
    ("dist_key", "bigint"),
    ("dist_area_code_key", "string"),
    ("dist_code_group_key", "int"),
    ("dist_code_key", "string"),
    ("process_key", "bigint"),
    ("report_key", "bigint"),
    ("report_row_key", "bigint"),
    ("ice_work_key", "bigint"),
    ("ice_ip_base_key", "bigint"),
    ("ice_ip_name_key", "bigint"),
    ("commission_type_key", "smallint"),
    ("society_code", "string"),
    ("usage_report_society_code", "string"),
    ("help_society_code", "string"),
    ("production_key", "string"),
    ("country_of_use_code", "string"),
    ("cae_code", "string"),
    ("type_of_right", "string"),
    ("work_key", "bigint"),
    ("usage_key", "bigint"),
    ("car", "int"),
    ("date_of_use", "date"),
    ("currency_code", "string"),
    ("number_of_uses_by_work", "int"),
    ("duration_sec_by_work", "int"),
    ("share_prc", "decimal(5,2)"),
    ("amount_to_distribute", "decimal(18,4)"),
    ("commission_amount", "decimal(18,4)"),
    ("commission_percent", "decimal(5,2)"),
    ("amount_after_commission", "decimal(18,4)"),
    ("deduct_amount_tot", "decimal(18,4)"),
    ("deduct_amount_stip", "decimal(18,4)"),
    ("deduct_amount_mem", "decimal(18,4)"),
    ("deduct_amount_other", "decimal(18,4)"),
    ("amount_distributed", "decimal(18,4)"),
]
