"""Small tables written for one test, for jobs that read a folder."""


def folder_of(spark, path, **tables) -> str:
    """A folder with a Parquet table for each (rows, schema)."""
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(3).write.parquet(f"{path}/{name}.parquet")
    return str(path)
