"""Jobs that read and write the layered tables: bronze, silver, gold, the
load bookmark, catalog publishing, the analytics models and a full refresh."""
