"""Clean coordinates, enrich them with the nearest postcode, and store and report on the results.

``functions``  column expressions
``operators``  DataFrame transformations
``sources``    I/O for files, tables, SQL databases and the postcode web service
``plans``      end-to-end batch jobs
``streaming``  end-to-end streaming jobs
``queries``    predefined jobs and reports over a directory of Parquet tables
"""

__version__ = "0.1.0"
