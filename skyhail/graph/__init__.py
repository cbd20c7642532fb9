"""The route network as a graph: airports are vertices and flights are directed edges.

Flights outnumber routes by many orders of magnitude, so wherever possible the algorithms first
aggregate flights into one weighted edge per route and then run on the routes.
"""
