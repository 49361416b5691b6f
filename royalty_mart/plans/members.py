"""Member profile of authors and publishers.

The member register holds one row per member with its addresses as a list.
The profile keeps member types 01-04 and 07 and decodes it into printed
labels; it enriches the rights-holder dimension through the holder's
affiliation number. Lookups go to the fixed, small code lists, which are
broadcast: their size does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from royalty_mart.functions import (
    birth_date_from_id,
    decode_number_code,
    deceased_label,
    member_type_label,
    org_number,
    register_name,
)
from royalty_mart.functions.codes import (
    CLOSURE_LABELS,
    GENDER_LABELS,
    MEMBER_TYPES,
    ORGANISATION_TYPES,
    PERSON_TYPES,
    STATUS_LABELS,
    UNKNOWN_STATUS,
    UNKNOWN_VALUE,
    YES_NO_LABELS,
)
from royalty_mart.sources.store import assert_unique
from royalty_mart.sources.tables import Inputs, code_list

MAIN_ADDRESS = "01"
DOMESTIC_COUNTRY = "SE"

STG_MEMBER_COLUMNS = [
    "member_number", "member_type", "member_name", "birth_date", "registration_country",
    "org_number", "created_date", "affiliated_from", "affiliated_to", "deceased",
    "deceased_date", "status", "status_date", "status_reason", "status_reason_date", "closure",
    "gender", "language_code", "changed_society", "payout_stopped", "country_code", "town",
    "postcode", "municipality", "county",
]


def profile_members(members: DataFrame) -> DataFrame:
    """Members of the profiled types (compared exactly as stored)."""
    return members.where(F.col("mdmdty").isin(*MEMBER_TYPES))


def build_member_identity(members: DataFrame) -> DataFrame:
    m = profile_members(members)
    person = F.col("mdmdty").isin(*PERSON_TYPES)
    org = F.col("mdmdty").isin(*ORGANISATION_TYPES)
    return m.select(
        F.col("mdmdnr").alias("member_number"),
        member_type_label("mdmdty").alias("member_type"),
        register_name("mdnamn", "mdfnmn", org).alias("member_name"),
        F.when(person, birth_date_from_id("mdopnr")).alias("birth_date"),
        F.when(person, F.col("mdmedb")).alias("registration_country"),
        F.when(org, org_number("mdopnr")).alias("org_number"),
    )


def build_member_status_labels(members: DataFrame, code_lists: DataFrame) -> DataFrame:
    m = profile_members(members)
    reasons = F.broadcast(code_list(code_lists, "status_reason").select(
        F.col("parentcode").alias("r_status"), F.col("code").alias("r_code"),
        F.col("description").alias("r_desc")))
    joined = m.join(reasons, (m["mdmdst"] == reasons["r_status"])
                    & (m["mdsokd"] == reasons["r_code"]), "left")
    return joined.select(
        F.col("mdmdnr").alias("member_number"),
        decode_number_code("mdmdst", STATUS_LABELS, UNKNOWN_STATUS).alias("status"),
        decode_number_code("mdstav", CLOSURE_LABELS, UNKNOWN_VALUE).alias("closure"),
        decode_number_code("mdknkd", GENDER_LABELS, UNKNOWN_VALUE).alias("gender"),
        decode_number_code("mdsbyt", YES_NO_LABELS, UNKNOWN_VALUE).alias("changed_society"),
        decode_number_code("mdstop", YES_NO_LABELS, UNKNOWN_VALUE).alias("payout_stopped"),
        deceased_label("mdaudt").alias("deceased"),
        F.concat(F.col("mdsokd"), F.lit(" - "), F.col("r_desc")).alias("status_reason"),
    )


def build_member_address(members: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Main domestic x main foreign address pairs per member, each side optional."""
    m = profile_members(members)
    domestic = F.filter("addresses", lambda a: (a["adadtp"] == MAIN_ADDRESS) & a["auland"].isNull())
    foreign = F.filter("addresses", lambda a: (a["adadtp"] == MAIN_ADDRESS) & a["auland"].isNotNull())
    pairs = (m.select("mdmdnr", domestic.alias("dom"), foreign.alias("fgn"))
             .select("mdmdnr", F.explode_outer("dom").alias("d"), "fgn")
             .select("mdmdnr", "d", F.explode_outer("fgn").alias("f")))
    town = F.col("d.asort")
    addressed = pairs.select(
        F.col("mdmdnr").alias("member_number"),
        F.when(F.trim(town) != "", F.lit(DOMESTIC_COUNTRY)).otherwise(F.col("f.auland"))
        .alias("country_code"),
        town.alias("town"),
        F.col("d.asponr").alias("postcode"),
    )
    postcodes = F.broadcast(code_list(code_lists, "postcode").select(
        F.col("code").alias("p_code"), F.col("description").alias("municipality"),
        F.col("description2").alias("county")))
    return addressed.join(postcodes, addressed["postcode"] == postcodes["p_code"], "left").select(
        "member_number", "country_code", "town", "postcode", "municipality", "county")


def build_stg_member_candidates(members: DataFrame, code_lists: DataFrame) -> DataFrame:
    """The profile rows before the uniqueness check on member number."""
    identity = build_member_identity(members)
    labels = build_member_status_labels(members, code_lists)
    address = build_member_address(members, code_lists)
    copied = profile_members(members).select(
        F.col("mdmdnr").alias("member_number"), F.col("crtdte").alias("created_date"),
        F.col("mdafdt").alias("affiliated_from"), F.col("mdatdt").alias("affiliated_to"),
        F.col("mdaudt").alias("deceased_date"), F.col("mdstdt").alias("status_date"),
        F.col("mdsodt").alias("status_reason_date"), F.col("mdspkd").alias("language_code"))
    return (identity.join(labels, "member_number", "inner")
            .join(address, "member_number", "inner")
            .join(copied, "member_number", "inner")
            .select(*STG_MEMBER_COLUMNS))


def build_stg_member(members: DataFrame, code_lists: DataFrame) -> DataFrame:
    """The 25-column member profile."""
    return build_stg_member_candidates(members, code_lists)


# --------------------------------------------------------------------------- queries

def member_identity(spark: SparkSession, root: str) -> DataFrame:
    """Type label, register name, birth date, country and org number per member."""
    return build_member_identity(Inputs(spark, root).members)


def member_status_labels(spark: SparkSession, root: str) -> DataFrame:
    """Decoded status, closure, gender, flags and status reason per member."""
    i = Inputs(spark, root)
    return build_member_status_labels(i.members, i.code_lists)


def member_address(spark: SparkSession, root: str) -> DataFrame:
    """Main domestic town and postcode, country, municipality and county per member."""
    i = Inputs(spark, root)
    return build_member_address(i.members, i.code_lists)


def stg_member(spark: SparkSession, root: str) -> DataFrame:
    """The member profile that enriches the rights-holder dimension.

    Fails when a member number would get two profile rows.
    """
    i = Inputs(spark, root)
    profile = build_stg_member(i.members, i.code_lists)
    assert_unique(profile, ["member_number"], "stg_member")
    return profile
