"""In-memory estimators, sized for a single station's daily data.

Models are trained per station, so a study fits millions of small models, whereas MLlib fits one large model per
job. Each Spark task therefore receives a few thousand rows and trains on them with these classes. The operators
handle feature engineering, scaling, folds, fan-out, hyperparameter selection and evaluation metrics, as well as
the tables of trees, SVMs and network units that single-model jobs use for inference.
"""
