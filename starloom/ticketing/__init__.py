"""A ticket seller's lakehouse: bookings, flights, passengers and airports.

``model`` defines the tables. The subpackages contain jobs of the form ``job(spark, folder)``, which
read a snapshot of those tables and return a DataFrame. A ``.sql`` file named after the job, next to
its module, defines the expected result independently of Spark; see ``expected``.
"""
