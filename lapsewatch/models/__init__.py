"""Preprocessing, classifiers, hyperparameter search and stacking on top of MLlib."""
