"""DataFrame operators: ``DataFrame -> DataFrame`` functions that compose with
``DataFrame.transform``. Generic operators take column names; domain constants live in
:mod:`quarry.plans`."""
