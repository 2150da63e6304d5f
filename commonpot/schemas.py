"""Schema definitions for the stored tables. Every column is nullable."""

from collections.abc import Mapping

# Decimal types for individual and aggregated USD amounts, exact to the cent.
MONEY_TYPE = "decimal(20,2)"
MONEY_TOTAL_TYPE = "decimal(38,2)"
TIMESTAMP_TYPE = "timestamp_ntz"

CONTRIBUTIONS = {
    "contribution_code": "string",
    "donor_name": "string",
    "fiscal_year": "int",
    "pooled_fund_id": "bigint",
    "pooled_fund_name": "string",
    "pledge_amt": MONEY_TYPE,
    "paid_amt": MONEY_TYPE,
    "pledge_date": TIMESTAMP_TYPE,
    "paid_date": TIMESTAMP_TYPE,
    "source_fund_id": "bigint",
}

PROJECTS = {
    "chf_project_code": "string",
    "allocation_year": "int",
    "pooled_fund_id": "bigint",
    "pooled_fund_name": "string",
    "organization_name": "string",
    "organization_type": "string",
    "project_title": "string",
    "project_status": "string",
    "budget": MONEY_TYPE,
    "project_summary": "string",
    "sector_name": "string",
    "admin_area": "string",
    "latitude": "double",
    "longitude": "double",
    "beneficiaries": "bigint",
    "approval_date": TIMESTAMP_TYPE,
    "start_date": "date",
    "end_date": "date",
}

UPDATES = {
    "update_id": "bigint",
    "changed_at": TIMESTAMP_TYPE,
    "received_at": TIMESTAMP_TYPE,
    "withdrawn": "boolean",
    **CONTRIBUTIONS,
}

GLOBAL_CONTRIBUTION_SCALARS = {
    "contribution_id": "bigint",
    "contribution_code": "string",
    "donor": "string",
    "country_code": "string",
    "region_name": "string",
    "contribution_year": "int",
    "donor_type": "string",
    "status_code": "int",
    "latest_date": TIMESTAMP_TYPE,
    "activity_date": TIMESTAMP_TYPE,
    "activity_date_type": "int",
    "pledge_calc_usd": MONEY_TYPE,
    "contribution_status": "string",
    "commitment_type": "string",
    "agreement_from_year": "int",
    "agreement_to_year": "int",
}

_INSTALMENTS_TYPE = f"array<struct<entry_date:{TIMESTAMP_TYPE},currency:string,amount_usd:{MONEY_TYPE}>>"

INSTALMENT_LISTS = {
    "pledges": _INSTALMENTS_TYPE,
    "commitments": _INSTALMENTS_TYPE,
    "receipts": _INSTALMENTS_TYPE,
    "writeoffs": f"array<struct<entry_date:{TIMESTAMP_TYPE},amount_usd:{MONEY_TYPE}>>",
}

GLOBAL_CONTRIBUTIONS = {**GLOBAL_CONTRIBUTION_SCALARS, **INSTALMENT_LISTS}

GLOBAL_PROJECTS = {
    "project_id": "bigint",
    "feed_year": "int",
    "country_name": "string",
    "agency_name": "string",
    "agency_short_name": "string",
    "project_sector_name": "string",
    "window_full_name": "string",
    "total_amount_approved": MONEY_TYPE,
}

CSV_DOWNLOADS = {
    "file_id": "bigint",
    "feed": "string",
    "fetched_at": TIMESTAMP_TYPE,
    "http_status": "int",
    "body": "string",
}

XML_DOWNLOADS = {
    "file_id": "bigint",
    "feed": "string",
    "feed_year": "int",
    "fetched_at": TIMESTAMP_TYPE,
    "http_status": "int",
    "body": "string",
}

ANNOUNCEMENTS = {
    "country": "string",
    "announcement": "string",
    "announcement_date": "date",
}
ALIASES = {"alias_name": "string", "alias_kind": "string", "canonical": "string"}
NOTE_RULES = {
    "rule_id": "bigint",
    "match_on": "string",
    "match_text": "string",
    "note": "string",
}
BOUNDARIES = {"boundary_name": "string", "geometry_wkb": "binary"}

TABLE_SCHEMAS = {
    "fund_contributions": CONTRIBUTIONS,
    "fund_projects": PROJECTS,
    "contribution_updates": UPDATES,
    "global_contributions": GLOBAL_CONTRIBUTIONS,
    "global_projects": GLOBAL_PROJECTS,
    "fund_feed_files": CSV_DOWNLOADS,
    "global_feed_files": XML_DOWNLOADS,
    "announcements": ANNOUNCEMENTS,
    "name_aliases": ALIASES,
    "note_rules": NOTE_RULES,
    "boundaries": BOUNDARIES,
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
