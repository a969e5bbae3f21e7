"""Writers: console, key-value hash, search index, SQL table, message topic
and user-defined per-task delivery.  Every writer runs on the executors;
nothing is collected to the driver."""
