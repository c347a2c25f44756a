"""The statutory 18-column journal audit file (FEC): export and re-import.

The file is pipe-separated with a header line; dates are ``yyyyMMdd`` and
amounts use a comma as decimal mark without grouping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEC_COLUMNS = [
    "JournalCode", "JournalLib", "EcritureNum", "EcritureDate", "CompteNum", "CompteLib", "CompAuxNum", "CompAuxLib",
    "PieceRef", "PieceDate", "EcritureLib", "Debit", "Credit", "EcritureLet", "DateLet", "ValidDate", "Montantdevise", "Idevise",
]
FEC_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType() if c == "EcritureNum" else T.StringType(), True) for c in FEC_COLUMNS]
)


def _ymd(c: Column) -> Column:
    return F.date_format(c, "yyyyMMdd")


def _from_ymd(c: str) -> Column:
    return F.to_date(F.col(c), "yyyyMMdd")


def _comma(c: Column) -> Column:
    return F.regexp_replace(c.cast("decimal(20,2)").cast("string"), r"\.", ",")


def fec_lines(lines: DataFrame, accounts: DataFrame, partners: DataFrame, company: str, start: str, end: str) -> DataFrame:
    """Accounted lines of a company and period in the 18 audit-file columns (plus sort keys)."""
    sel = lines.filter(
        (F.col("company") == company)
        & (F.col("status") == "accounted")
        & (F.col("date") >= F.lit(start).cast("date"))
        & (F.col("date") <= F.lit(end).cast("date"))
    ).dropDuplicates(["line_id"])
    acc = accounts.select("account", F.trim("name").alias("acc_name"))
    par = partners.select("partner_id", F.col("code").alias("p_code"), F.trim("name").alias("p_name"))
    j = sel.join(F.broadcast(acc), "account", "left").join(par, "partner_id", "left")
    foreign = F.col("currency").isNotNull() & (F.col("currency") != "EUR")
    origin = F.when(F.col("origin").isNull() | (F.trim(F.col("origin")) == ""), F.lit("NA")).otherwise(F.col("origin"))
    return j.select(
        F.col("journal").alias("JournalCode"),
        F.col("journal").alias("JournalLib"),
        F.col("move_id").alias("EcritureNum"),
        _ymd(F.col("date")).alias("EcritureDate"),
        F.col("account").alias("CompteNum"),
        F.coalesce(F.col("acc_name"), F.lit("")).alias("CompteLib"),
        F.coalesce(F.col("p_code"), F.lit("")).alias("CompAuxNum"),
        F.coalesce(F.col("p_name"), F.lit("")).alias("CompAuxLib"),
        origin.alias("PieceRef"),
        _ymd(F.col("date")).alias("PieceDate"),
        F.coalesce(F.regexp_replace(F.col("description"), r"\r\n|\r|\n|\|", " "), F.lit("")).alias("EcritureLib"),
        _comma(F.col("debit")).alias("Debit"),
        _comma(F.col("credit")).alias("Credit"),
        F.lit("").alias("EcritureLet"),
        F.lit("").alias("DateLet"),
        _ymd(F.col("created_at")).alias("ValidDate"),
        F.when(foreign, _comma(F.col("currency_amount"))).otherwise(F.lit("")).alias("Montantdevise"),
        F.when(foreign, F.col("currency")).otherwise(F.lit("")).alias("Idevise"),
        F.col("date").alias("_date"),
        F.col("line_id").alias("_line"),
    )


def write_fec(rows: DataFrame, path: str) -> None:
    """One pipe-separated file with a header, ordered by date, move and line."""
    (
        rows.orderBy("_date", "EcritureNum", "_line")
        .select(*FEC_COLUMNS)
        .coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("sep", "|")
        .option("quote", "\u0000")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", "")
        .option("nullValue", "")
        .csv(path)
    )


def read_fec(spark: SparkSession, path: str) -> DataFrame:
    """Parse an audit file with its explicit schema."""
    return (
        spark.read.option("header", True)
        .option("sep", "|")
        .option("quote", "\u0000")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(FEC_SCHEMA)
        .csv(path)
    )


def parse_amount(c: str) -> Column:
    return F.regexp_replace(F.col(c), ",", ".").cast("decimal(20,2)")


def validate_moves(fec: DataFrame) -> DataFrame:
    """Group audit-file lines into moves and validate each: balanced, and no two-sided line."""
    d, c = parse_amount("Debit"), parse_amount("Credit")
    agg = fec.groupBy("JournalCode", "EcritureNum").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(d).alias("total_debit"),
        F.sum(c).alias("total_credit"),
        F.count(F.when((d != 0) & (c != 0), 1)).alias("_both"),
    )
    unbalanced = F.col("total_debit") != F.col("total_credit")
    reason = F.when(unbalanced, F.lit("unbalanced")).when(F.col("_both") > 0, F.lit("debit and credit on one line"))
    return agg.select(
        "JournalCode", "EcritureNum", F.col("line_count").cast("bigint"),
        F.col("total_debit").cast("decimal(20,2)").alias("total_debit"), F.col("total_credit").cast("decimal(20,2)").alias("total_credit"),
        reason.isNull().alias("valid"), reason.alias("reason"),
    )


def fec_to_ledger(fec: DataFrame) -> DataFrame:
    """Audit-file lines back as journal lines."""
    return fec.select(
        F.col("JournalCode").alias("journal"), F.col("EcritureNum").alias("move_id"), _from_ymd("EcritureDate").alias("date"),
        F.col("CompteNum").alias("account"), F.col("CompAuxNum").alias("partner_code"), F.col("PieceRef").alias("origin"),
        F.col("EcritureLib").alias("description"), parse_amount("Debit").alias("debit"), parse_amount("Credit").alias("credit"),
        _from_ymd("ValidDate").alias("validated_on"),
        F.when(F.col("Montantdevise") != "", parse_amount("Montantdevise")).alias("currency_amount"),
        F.when(F.col("Idevise") != "", F.col("Idevise")).alias("currency"),
    )
