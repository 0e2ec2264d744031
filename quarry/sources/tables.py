"""Declared schemas of the raw tables and a reader that applies them.

Declaring the schema avoids a second pass for inference and keeps the types stable
when a file lacks values; Parquet readers then prune to the columns a job uses and
push filters into the scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


SCHEMAS: dict[str, str] = {
    "products": ("Ingredient STRING, DF_Route STRING, Trade_Name STRING, Applicant STRING, "
                 "Strength STRING, Appl_Type STRING, Appl_No STRING, Product_No STRING, "
                 "TE_Code STRING, Approval_Date STRING, RLD STRING, RS STRING, Type STRING, "
                 "Applicant_Full_Name STRING"),
    "exclusivity": ("Appl_Type STRING, Appl_No STRING, Product_No STRING, "
                    "Exclusivity_Code STRING, Exclusivity_Date STRING"),
    "patents": ("Appl_Type STRING, Appl_No STRING, Product_No STRING, Patent_No STRING, "
                "Patent_Expire_Date_Text STRING, Drug_Substance_Flag STRING, "
                "Drug_Product_Flag STRING, Patent_Use_Code STRING, Delist_Flag STRING, "
                "Submission_Date STRING"),
    "shortages": ("Proprietary_Name STRING, Generic_Name STRING, Drug_Dosage_Form STRING, "
                  "Drug_Strength STRING, Therapeutic_Category STRING, Company_Name STRING, "
                  "Status STRING, Availability_Information STRING, Change_Date STRING, "
                  "Date_Discontinued STRING, Date_of_Update STRING, "
                  "Initial_Posting_Date STRING, Reason_for_Shortage STRING, "
                  "Related_Information STRING, received_at TIMESTAMP"),
    "class_lookup": "Ingredient STRING, Therapeutic_Class STRING",
    "model_replies": "ingredient STRING, attempt INT, reply STRING, replied_at TIMESTAMP",
    "approvals": ("Appl_No STRING, Applicant STRING, Therapeutic_Class STRING, Type STRING, "
                  "SubmissionType STRING, Sub_Class STRING, Year BIGINT, Days DOUBLE"),
    "listings": ("ID BIGINT, property_scope STRING, availability STRING, location STRING, "
                 "size STRING, total_sqft STRING, bath DOUBLE, balcony DOUBLE, BER STRING, "
                 "Renovation_needed STRING, buying_or_not_buying STRING, "
                 "price_per_sqft_usd DOUBLE"),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table stored as Parquet under ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
