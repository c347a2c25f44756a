"""XML bank-to-customer statements (CAMT.053) in the statement-line schema of the fixed-width import."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_AMT = T.StructType([T.StructField("_Ccy", T.StringType()), T.StructField("_VALUE", T.StringType())])
_DT = T.StructType([T.StructField("Dt", T.StringType())])
CAMT_SCHEMA = T.StructType([
    T.StructField("Id", T.StringType()),
    T.StructField("Acct", T.StructType([T.StructField("Id", T.StructType([T.StructField("IBAN", T.StringType())])), T.StructField("Ccy", T.StringType())])),
    T.StructField("Bal", T.ArrayType(T.StructType([
        T.StructField("Tp", T.StructType([T.StructField("CdOrPrtry", T.StructType([T.StructField("Cd", T.StringType())]))])),
        T.StructField("Amt", _AMT), T.StructField("CdtDbtInd", T.StringType()), T.StructField("Dt", _DT),
    ]))),
    T.StructField("Ntry", T.ArrayType(T.StructType([
        T.StructField("Amt", _AMT), T.StructField("CdtDbtInd", T.StringType()), T.StructField("BookgDt", _DT), T.StructField("ValDt", _DT),
        T.StructField("NtryDtls", T.StructType([T.StructField("TxDtls", T.StructType([
            T.StructField("Refs", T.StructType([T.StructField("EndToEndId", T.StringType())])),
            T.StructField("RmtInf", T.StructType([T.StructField("Ustrd", T.StringType())])),
        ]))])),
    ]))),
])


def _signed(amt, ind):
    value = amt["_VALUE"].cast("decimal(20,2)")
    return F.when(ind == "DBIT", -value).otherwise(value)


def read_camt053(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Parse statements (row tag ``Stmt``) with an explicit schema.

    Returns ``lines`` (one row per entry, the credit/debit indicator giving
    the sign) and ``balances`` (opening and closing per statement, with the
    check that opening plus entries equals closing).
    """
    stmts = spark.read.format("xml").option("rowTag", "Stmt").schema(CAMT_SCHEMA).load(path)
    base = stmts.select(F.col("Id").alias("statement_id"), F.col("Acct.Id.IBAN").alias("account_number"), F.col("Acct.Ccy").alias("currency"), "Bal", "Ntry")
    lines = base.select("statement_id", "account_number", "currency", F.posexplode("Ntry").alias("pos", "e")).select(
        "statement_id", (F.col("pos") + 1).cast("int").alias("line_no"), "account_number", "currency",
        F.to_date("e.BookgDt.Dt").alias("operation_date"), F.to_date("e.ValDt.Dt").alias("value_date"),
        F.col("e.NtryDtls.TxDtls.RmtInf.Ustrd").alias("label"), F.col("e.NtryDtls.TxDtls.Refs.EndToEndId").alias("reference"),
        _signed(F.col("e.Amt"), F.col("e.CdtDbtInd")).alias("amount"), F.col("e.CdtDbtInd").alias("side"),
    )
    bals = base.select("statement_id", F.explode("Bal").alias("b")).groupBy("statement_id").agg(
        F.max(F.when(F.col("b.Tp.CdOrPrtry.Cd") == "OPBD", _signed(F.col("b.Amt"), F.col("b.CdtDbtInd")))).alias("opening"),
        F.max(F.when(F.col("b.Tp.CdOrPrtry.Cd") == "CLBD", _signed(F.col("b.Amt"), F.col("b.CdtDbtInd")))).alias("closing"),
    )
    sums = lines.groupBy("statement_id").agg(F.sum("amount").alias("movements"))
    balances = bals.join(sums, "statement_id", "left").withColumn(
        "balance_ok", F.coalesce(F.col("opening") + F.coalesce(F.col("movements"), F.lit(0)) == F.col("closing"), F.lit(False))
    )
    return {"lines": lines, "balances": balances}
