"""Operators take DataFrames and return DataFrames or fitted models. They do not handle file paths.

* Parsing, counting and probability estimation: ``records``, ``counting``, ``probabilities``.
* Value lookups for models of any size: ``lookup``, ``cell_lookup``, ``count_model``.
* Scoring rules: ``product_rule``, ``smoothed_rule``, ``scoped_rule``, ``word_models``.
* Model evaluation: ``evaluation``, ``validation``, ``calibration``, ``sweeps``.
* Data quality and profiling: ``input_checks``, ``consistency``, ``association``, ``sketches``,
  ``corrections``.
* Additional models: ``numeric``, ``dependence_models``, ``attribute_weights``, ``boosting``,
  ``hidden_labels``, ``logistic``.
"""
