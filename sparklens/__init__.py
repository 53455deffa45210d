"""sparklens: analytics jobs expressed as Spark DataFrame plans.

Sub-packages:

* ``sources``   - table loading, delimited files, keyed upserts.
* ``functions`` - column-expression helpers and small numeric kernels.
* ``operators`` - reusable ``DataFrame -> DataFrame`` building blocks.
* ``plans``     - the analytics jobs, one module per subject area.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
