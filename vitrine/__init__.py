"""vitrine: a Spark-native retail analytics warehouse.

It turns the operational tables of a multi-country retail chain (till
receipts, purchase orders, web order events, after-sales returns, shelf
counts and their reference tables) into a validated star schema, the daily
store performance aggregate, twenty commercial, financial, supply-chain,
after-sales and e-commerce indicators, role-limited views, live web-order
counts and a store demand forecast.

Sub-packages:

* ``sources``   -- reading operational extracts and writing warehouse tables.
* ``functions`` -- column expressions: money arithmetic and calendar keys.
* ``operators`` -- reusable DataFrame operators (dedupe, latest state,
  dense ids, top-k, data-quality checks, period shifts).
* ``plans``     -- the table builders, aggregates, indicators, views and
  forecast, each a function from DataFrames to a DataFrame.
* ``streaming`` -- Structured Streaming jobs over web order events.
* ``jobs``      -- one entry point per job, taking a session and the folder
  that holds the operational extracts.
"""

__version__ = "0.1.0"
