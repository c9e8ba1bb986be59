"""Reading the input tables and writing published outputs."""

from docketflow.sources.tables import read_table
