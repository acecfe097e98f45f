"""Readers, writers and stored tables."""

from commitlens.sources.tables import read_account_refresh, read_accounts, read_world_cities, table_path

__all__ = ["read_account_refresh", "read_accounts", "read_world_cities", "table_path"]
