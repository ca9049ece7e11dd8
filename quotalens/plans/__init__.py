"""End-to-end jobs: read the stored tables from a data folder, run the operators,
and return (or write) the result. Each job takes the Spark session and the
folder holding the tables."""
