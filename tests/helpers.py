"""Small hand-made inputs shaped like the landed sales feed and the retail tables."""

from __future__ import annotations

import datetime as dt

FEED_DDL = ("source_file string, line_no int, file_time timestamp_ntz, Branch_ID string, "
            "Dealer_ID string, Model_ID string, Revenue string, Units_Sold string, "
            "Date_ID string, Day string, Month string, Year string, BranchName string, "
            "DealerName string, Product_Name string")
MARKS_DDL = "last_load string, set_at timestamp_ntz"
REGISTRY_DDL = "dataset string, column_name string, data_type string, column_position int"
LINES_DDL = "line_id long, dataset string, file_name string, line_no int, line string"

T0 = dt.datetime(2024, 1, 1, 8, 0, 0)


def sale(file="f1.csv", line=2, branch="BR0000001", dealer="DLR00000001", model="Vel-M1",
         revenue="100", units="1", date="DT01000", branch_name="North", dealer_name="Dealer A",
         landed=T0, day="1", month="1", year="2020"):
    """One landed line; every business value is text, as it was in the file."""
    return (file, line, landed, branch, dealer, model, revenue, units, date, day, month, year,
            branch_name, dealer_name, "Velora")


def feed(spark, rows):
    return spark.createDataFrame(rows, FEED_DDL)


def marks(spark, rows):
    return spark.createDataFrame(rows, MARKS_DDL)
