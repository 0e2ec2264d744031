"""Fragments shared by the reference SQL of the jobs (DuckDB dialect)."""

from __future__ import annotations

from quarry.functions.dates import MONTH_ABBREVIATIONS
from quarry.functions.missing import MISSING_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def norm(col: str, alias: str | None = None) -> str:
    """SQL turning a missing-value token into NULL."""
    q = f'"{col}"'
    return f'CASE WHEN {q} IN ({_TOKENS}) THEN NULL ELSE {q} END AS "{alias or col}"'


def norm_all(cols: list[str]) -> str:
    return ", ".join(norm(c) for c in cols)


def parse_date(expr: str) -> str:
    months = "|".join(MONTH_ABBREVIATIONS)
    return (f"CASE WHEN regexp_full_match({expr}, '({months}) [0-9]{{1,2}}, [0-9]{{4}}') "
            f"THEN CAST(try_strptime({expr}, '%b %d, %Y') AS DATE) "
            f"WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({expr}, '%Y-%m-%d') AS DATE) END")


PRODUCT_COLS = ["Ingredient", "DF_Route", "Trade_Name", "Applicant", "Strength", "Appl_Type",
                "Appl_No", "Product_No", "TE_Code", "Approval_Date", "RLD", "RS", "Type",
                "Applicant_Full_Name"]
EXCLUSIVITY_COLS = ["Appl_Type", "Appl_No", "Product_No", "Exclusivity_Code", "Exclusivity_Date"]
PATENT_COLS = ["Appl_Type", "Appl_No", "Product_No", "Patent_No", "Patent_Expire_Date_Text",
               "Drug_Substance_Flag", "Drug_Product_Flag", "Patent_Use_Code", "Delist_Flag",
               "Submission_Date"]
SHORTAGE_COLS = ["Proprietary_Name", "Generic_Name", "Drug_Dosage_Form", "Drug_Strength",
                 "Therapeutic_Category", "Company_Name", "Status", "Availability_Information",
                 "Change_Date", "Date_Discontinued", "Date_of_Update", "Initial_Posting_Date",
                 "Reason_for_Shortage", "Related_Information"]
