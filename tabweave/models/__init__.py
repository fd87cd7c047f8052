"""Learners: linear models from distributed sufficient statistics, MLlib
trees and networks, and composed learners (kNN, AdaBoost, data-parallel MLP)."""
